-- Legs per month number over the starting legs plus every streamed delivery.
SELECT CAST(month(flight_date) AS INTEGER) AS month, count(flight_id) AS num_flights
FROM all_legs GROUP BY 1
