-- Legs with a flight id per day of the month, merging months.
SELECT CAST(day(flight_date) AS INTEGER) AS day, count(flight_id) AS num_flights
FROM legs GROUP BY 1
