-- Passenger ids on more than one passengers row, with their distinct name pairs.
WITH per_version AS (
  SELECT passenger_id, first_name, last_name, count(*) AS n
  FROM people WHERE passenger_id IS NOT NULL GROUP BY ALL
)
SELECT passenger_id, sum(n)::BIGINT AS num_rows, count(*) AS versions
FROM per_version GROUP BY 1 HAVING sum(n) > 1
