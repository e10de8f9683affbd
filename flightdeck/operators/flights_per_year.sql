-- Legs with a flight id per calendar year.
SELECT CAST(year(flight_date) AS INTEGER) AS year, count(flight_id) AS num_flights
FROM legs GROUP BY 1
