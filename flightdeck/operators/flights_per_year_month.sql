-- Legs with a flight id per calendar month, years kept apart.
SELECT CAST(date_trunc('month', flight_date) AS DATE) AS year_month, count(flight_id) AS num_flights
FROM legs GROUP BY 1
