-- Per month of 2017, pairs sharing more than 5 flights that month, with first and last shared day.
WITH kept AS (
  SELECT *, CAST(month(flight_date) AS INTEGER) AS month FROM legs
  WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL AND year(flight_date) = 2017
), seats AS (
  SELECT DISTINCT month, flight_id, passenger_id,
         min(flight_date) OVER (PARTITION BY month, flight_id) AS d
  FROM kept
)
SELECT a.month, a.passenger_id AS passenger1_id, b.passenger_id AS passenger2_id,
       count(*) AS flights_together, min(a.d) AS first_date, max(a.d) AS last_date
FROM seats a JOIN seats b
  ON a.month = b.month AND a.flight_id = b.flight_id AND a.passenger_id < b.passenger_id
GROUP BY 1, 2, 3 HAVING count(*) > 5
