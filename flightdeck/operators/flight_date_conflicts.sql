-- Flights whose legs carry more than one date or more than one complete route.
SELECT flight_id,
       count(DISTINCT flight_date) AS num_dates,
       count(DISTINCT CASE WHEN origin IS NOT NULL AND destination IS NOT NULL THEN [origin, destination] END) AS num_routes,
       count(*) AS num_legs,
       min(flight_date) AS first_date, max(flight_date) AS last_date
FROM legs WHERE flight_id IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT flight_date) > 1
    OR count(DISTINCT CASE WHEN origin IS NOT NULL AND destination IS NOT NULL THEN [origin, destination] END) > 1
