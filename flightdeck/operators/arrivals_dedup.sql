-- One row per delivered leg (typed values equal, nulls equal): earliest receipt and delivery count.
SELECT passenger_id, flight_id, origin, destination, flight_date,
       min(received_at) AS received_at, count(*) AS deliveries
FROM arrivals GROUP BY ALL
