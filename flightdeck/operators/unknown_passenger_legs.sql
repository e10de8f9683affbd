-- Leg passenger ids absent from the passenger table, with their leg rows.
SELECT passenger_id, count(*) AS num_legs
FROM legs
WHERE passenger_id IS NOT NULL
  AND passenger_id NOT IN (SELECT passenger_id FROM people WHERE passenger_id IS NOT NULL)
GROUP BY 1
