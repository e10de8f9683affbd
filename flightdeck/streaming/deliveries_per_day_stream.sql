-- Different legs delivered at most seven days after their flight, and the number of later deliveries.
SELECT flight_date,
       count(DISTINCT (coalesce(passenger_id, -1), coalesce(flight_id, -1), coalesce(origin, ''), coalesce(destination, '')))
         FILTER (CAST(received_at AS DATE) <= flight_date + 7) AS legs,
       count(*) FILTER (CAST(received_at AS DATE) > flight_date + 7) AS late_rows
FROM arrivals WHERE flight_date IS NOT NULL AND received_at IS NOT NULL GROUP BY 1
