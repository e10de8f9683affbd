-- Legs per passenger and directed route, with both ids and both countries known.
SELECT passenger_id, origin, destination, count(*) AS num_flights FROM legs
WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
GROUP BY ALL
