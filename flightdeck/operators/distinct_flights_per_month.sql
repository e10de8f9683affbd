-- Distinct flight ids per month number.
SELECT CAST(month(flight_date) AS INTEGER) AS month, count(DISTINCT flight_id) AS num_flights
FROM legs GROUP BY 1
