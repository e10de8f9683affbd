-- One row per flight: first day, most named route, legs and distinct passengers.
WITH named AS (
  SELECT flight_id, origin, destination,
         row_number() OVER (PARTITION BY flight_id ORDER BY count(*) DESC, origin, destination) AS place
  FROM legs WHERE flight_id IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
  GROUP BY flight_id, origin, destination
), flights AS (
  SELECT flight_id, min(flight_date) AS flight_date, count(*) AS num_legs, count(DISTINCT passenger_id) AS passengers
  FROM legs WHERE flight_id IS NOT NULL GROUP BY 1
)
SELECT f.flight_id, flight_date, origin, destination, num_legs, passengers
FROM flights f LEFT JOIN named n ON f.flight_id = n.flight_id AND place = 1
