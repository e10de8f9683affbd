-- Unordered pairs sharing more than 3 distinct flights.
WITH seats AS (
  SELECT DISTINCT flight_id, passenger_id FROM legs
  WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL
)
SELECT a.passenger_id AS passenger1_id, b.passenger_id AS passenger2_id, count(*) AS flights_together
FROM seats a JOIN seats b ON a.flight_id = b.flight_id AND a.passenger_id < b.passenger_id
GROUP BY 1, 2 HAVING count(*) > 3
