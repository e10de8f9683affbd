-- Legs, flights and passengers at every combination of month, origin and destination.
SELECT CASE grouping(m, origin, destination)
         WHEN 0 THEN 'month+origin+destination' WHEN 1 THEN 'month+origin' WHEN 2 THEN 'month+destination'
         WHEN 3 THEN 'month' WHEN 4 THEN 'origin+destination' WHEN 5 THEN 'origin' WHEN 6 THEN 'destination'
         ELSE 'all' END AS level,
       m AS month, origin, destination, count(flight_id) AS num_flights,
       count(DISTINCT flight_id) AS distinct_flights, count(DISTINCT passenger_id) AS passengers
FROM (SELECT *, month(flight_date) AS m FROM legs) GROUP BY CUBE (m, origin, destination)
