-- Passenger and flight combinations on more than one leg row, with their distinct versions.
WITH per_version AS (
  SELECT passenger_id, flight_id, origin, destination, flight_date, count(*) AS n
  FROM legs WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL
  GROUP BY ALL
)
SELECT passenger_id, flight_id, sum(n)::BIGINT AS num_rows, count(*) AS versions
FROM per_version GROUP BY 1, 2 HAVING sum(n) > 1
