-- Raw leg rows with a present (non-blank) id or date that converts to null, naming the bad columns.
WITH marked AS (
  SELECT passengerId, flightId, "from", "to", "date",
    list_filter([
      CASE WHEN passengerId IS NOT NULL AND regexp_replace(passengerId, '^\s+|\s+$', '', 'g') <> '' AND passenger_id IS NULL THEN 'passengerId' END,
      CASE WHEN flightId IS NOT NULL AND regexp_replace(flightId, '^\s+|\s+$', '', 'g') <> '' AND flight_id IS NULL THEN 'flightId' END,
      CASE WHEN "date" IS NOT NULL AND regexp_replace("date", '^\s+|\s+$', '', 'g') <> '' AND flight_date IS NULL THEN 'date' END
    ], lambda x: x IS NOT NULL) AS bad_columns
  FROM legs_checked
)
SELECT * FROM marked WHERE len(bad_columns) > 0
