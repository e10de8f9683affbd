-- For each of the 100 most frequent flyers, passengers sharing more than 3 flights with them.
WITH counts AS (
  SELECT passenger_id, count(flight_id) AS num_flights
  FROM legs WHERE passenger_id IS NOT NULL GROUP BY 1
), flyers AS (
  SELECT passenger_id AS flyer_id FROM counts ORDER BY num_flights DESC, passenger_id LIMIT 100
), seats AS (
  SELECT DISTINCT flight_id, passenger_id FROM legs
  WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL
)
SELECT f.flyer_id, b.passenger_id AS companion_id, count(*) AS flights_together
FROM flyers f
JOIN seats a ON a.passenger_id = f.flyer_id
JOIN seats b ON b.flight_id = a.flight_id AND b.passenger_id <> f.flyer_id
GROUP BY 1, 2 HAVING count(*) > 3
