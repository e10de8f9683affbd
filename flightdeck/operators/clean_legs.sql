-- One row per passenger and flight with the day and route of the flight; rows that said otherwise are repaired.
WITH tidy AS (
  SELECT passenger_id, flight_id, flight_date, origin, destination,
         NULLIF(lower(regexp_replace(origin, '^\s+|\s+$', '', 'g')), '') AS o,
         NULLIF(lower(regexp_replace(destination, '^\s+|\s+$', '', 'g')), '') AS d
  FROM all_legs WHERE flight_id IS NOT NULL
), days AS (SELECT flight_id, min(flight_date) AS day FROM tidy GROUP BY 1),
named AS (
  SELECT flight_id, o, d, row_number() OVER (PARTITION BY flight_id ORDER BY count(*) DESC, o, d) AS place
  FROM tidy WHERE o IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2, 3
)
SELECT t.passenger_id, t.flight_id, day AS flight_date, n.o AS origin, n.d AS destination, count(*) AS num_rows,
       count(*) FILTER (t.flight_date IS DISTINCT FROM day OR t.origin IS DISTINCT FROM n.o OR t.destination IS DISTINCT FROM n.d)
FROM tidy t JOIN days USING (flight_id) LEFT JOIN named n ON n.flight_id = t.flight_id AND n.place = 1
WHERE t.passenger_id IS NOT NULL GROUP BY 1, 2, 3, 4, 5
