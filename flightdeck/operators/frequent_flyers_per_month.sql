-- Per month number, the ten passengers with the most legs.
WITH counts AS (
  SELECT CAST(month(flight_date) AS INTEGER) AS month, passenger_id, count(*) AS num_flights
  FROM legs
  WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL AND flight_date IS NOT NULL
  GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY num_flights DESC, passenger_id) AS INTEGER) AS rank
  FROM counts
)
SELECT month, rank, passenger_id, num_flights FROM ranked WHERE rank <= 10
