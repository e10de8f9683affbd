-- Legs with a flight id per ISO weekday, 1 = Monday.
SELECT CAST(isodow(flight_date) AS INTEGER) AS weekday, count(flight_id) AS num_flights
FROM legs GROUP BY 1
