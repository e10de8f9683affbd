-- Legs with a flight id per month number, merging years; null dates form a bucket.
SELECT CAST(month(flight_date) AS INTEGER) AS month, count(flight_id) AS num_flights
FROM legs GROUP BY 1
