-- Pairs sharing more than 3 flights with both passengers' names; repeated ids multiply rows.
WITH seats AS (
  SELECT DISTINCT flight_id, passenger_id FROM legs
  WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL
), pairs AS (
  SELECT a.passenger_id AS passenger1_id, b.passenger_id AS passenger2_id, count(*) AS flights_together
  FROM seats a JOIN seats b ON a.flight_id = b.flight_id AND a.passenger_id < b.passenger_id
  GROUP BY 1, 2 HAVING count(*) > 3
)
SELECT x.passenger1_id, x.passenger2_id, x.flights_together,
       p1.first_name AS first_name1, p1.last_name AS last_name1,
       p2.first_name AS first_name2, p2.last_name AS last_name2
FROM pairs x
JOIN people p1 ON p1.passenger_id = x.passenger1_id
JOIN people p2 ON p2.passenger_id = x.passenger2_id
