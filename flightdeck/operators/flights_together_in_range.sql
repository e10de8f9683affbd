-- Pairs sharing more than 5 flights among legs dated 2017-01-01..2017-02-01; a flight's day is its smallest kept date.
WITH kept AS (
  SELECT * FROM legs
  WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL
    AND flight_date BETWEEN DATE '2017-01-01' AND DATE '2017-02-01'
), seats AS (
  SELECT DISTINCT flight_id, passenger_id, min(flight_date) OVER (PARTITION BY flight_id) AS d FROM kept
)
SELECT a.passenger_id AS passenger1_id, b.passenger_id AS passenger2_id,
       count(*) AS flights_together, min(a.d) AS first_date, max(a.d) AS last_date
FROM seats a JOIN seats b ON a.flight_id = b.flight_id AND a.passenger_id < b.passenger_id
GROUP BY 1, 2 HAVING count(*) > 5
