-- Top 100 passengers by legs (ties to the smaller id), then every matching passengers row.
WITH counts AS (
  SELECT passenger_id, count(flight_id) AS num_flights
  FROM legs WHERE passenger_id IS NOT NULL GROUP BY 1
), top AS (
  SELECT * FROM counts ORDER BY num_flights DESC, passenger_id LIMIT 100
)
SELECT t.passenger_id, t.num_flights, p.first_name, p.last_name
FROM top t JOIN people p ON p.passenger_id = t.passenger_id
