-- Typed views of the raw tables, following the conversion rules of the
-- sources module: trimmed ids of an optional sign and ASCII digits that fit
-- 32 bits; dates that are a real year[-month[-day]] optionally followed by a
-- space or T and a time of day; empty text becomes null.
legs_checked AS (
  SELECT
    passengerId, flightId, "from", "to", "date",
    CASE WHEN regexp_matches(pid_t, '^[+-]?[0-9]+$') THEN TRY_CAST(pid_t AS INTEGER) END AS passenger_id,
    CASE WHEN regexp_matches(fid_t, '^[+-]?[0-9]+$') THEN TRY_CAST(fid_t AS INTEGER) END AS flight_id,
    NULLIF("from", '') AS origin,
    NULLIF("to", '') AS destination,
    CASE WHEN regexp_matches(date_t, '^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2})?)?([ T]([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?$')
      THEN TRY_CAST(printf('%s-%02d-%02d',
             regexp_extract(date_t, '^([0-9]{4})', 1),
             CAST(COALESCE(NULLIF(regexp_extract(date_t, '^[0-9]{4}-([0-9]{1,2})', 1), ''), '1') AS INTEGER),
             CAST(COALESCE(NULLIF(regexp_extract(date_t, '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), ''), '1') AS INTEGER)) AS DATE)
    END AS flight_date
  FROM (
    SELECT *,
      regexp_replace(passengerId, '^\s+|\s+$', '', 'g') AS pid_t,
      regexp_replace(flightId, '^\s+|\s+$', '', 'g') AS fid_t,
      regexp_replace("date", '^\s+|\s+$', '', 'g') AS date_t
    FROM flight_legs
  )
),
legs AS (
  SELECT passenger_id, flight_id, origin, destination, flight_date FROM legs_checked
),
arrivals AS (
  SELECT
    CASE WHEN regexp_matches(pid_t, '^[+-]?[0-9]+$') THEN TRY_CAST(pid_t AS INTEGER) END AS passenger_id,
    CASE WHEN regexp_matches(fid_t, '^[+-]?[0-9]+$') THEN TRY_CAST(fid_t AS INTEGER) END AS flight_id,
    NULLIF("from", '') AS origin,
    NULLIF("to", '') AS destination,
    CASE WHEN regexp_matches(date_t, '^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2})?)?([ T]([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?$')
      THEN TRY_CAST(printf('%s-%02d-%02d',
             regexp_extract(date_t, '^([0-9]{4})', 1),
             CAST(COALESCE(NULLIF(regexp_extract(date_t, '^[0-9]{4}-([0-9]{1,2})', 1), ''), '1') AS INTEGER),
             CAST(COALESCE(NULLIF(regexp_extract(date_t, '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), ''), '1') AS INTEGER)) AS DATE)
    END AS flight_date,
    receivedAt AS received_at
  FROM (
    SELECT *,
      regexp_replace(passengerId, '^\s+|\s+$', '', 'g') AS pid_t,
      regexp_replace(flightId, '^\s+|\s+$', '', 'g') AS fid_t,
      regexp_replace("date", '^\s+|\s+$', '', 'g') AS date_t
    FROM leg_arrivals
  )
),
all_legs AS (
  SELECT * FROM legs
  UNION ALL
  SELECT passenger_id, flight_id, origin, destination, flight_date FROM arrivals
),
people AS (
  SELECT
    CASE WHEN regexp_matches(pid_t, '^[+-]?[0-9]+$') THEN TRY_CAST(pid_t AS INTEGER) END AS passenger_id,
    NULLIF(firstName, '') AS first_name,
    NULLIF(lastName, '') AS last_name
  FROM (SELECT *, regexp_replace(passengerId, '^\s+|\s+$', '', 'g') AS pid_t FROM passengers)
)
