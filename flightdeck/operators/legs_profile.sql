-- Per raw leg column: rows, missing (null or blank), bad (present but unconvertible), distinct raw texts.
WITH cells AS (
  SELECT 'passengerId' AS "column", passengerId AS value, passenger_id IS NULL AS unconverted FROM legs_checked
  UNION ALL SELECT 'flightId', flightId, flight_id IS NULL FROM legs_checked
  UNION ALL SELECT 'from', "from", false FROM legs_checked
  UNION ALL SELECT 'to', "to", false FROM legs_checked
  UNION ALL SELECT 'date', "date", flight_date IS NULL FROM legs_checked
), marked AS (
  SELECT "column", value,
         value IS NULL OR regexp_replace(value, '^\s+|\s+$', '', 'g') = '' AS missing,
         unconverted
  FROM cells
)
SELECT "column", count(*) AS num_rows,
       count(*) FILTER (WHERE missing) AS missing,
       count(*) FILTER (WHERE NOT missing AND unconverted) AS bad,
       count(DISTINCT CASE WHEN NOT missing THEN value END) AS distinct_values
FROM marked GROUP BY 1
