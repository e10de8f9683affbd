-- Flights per route and day against the mean of the same weekday in the four weeks before and after.
WITH named AS (
  SELECT flight_id, origin, destination,
         row_number() OVER (PARTITION BY flight_id ORDER BY count(*) DESC, origin, destination) AS place
  FROM legs WHERE flight_id IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL GROUP BY 1, 2, 3
), flights AS (
  SELECT flight_id, min(flight_date) AS day FROM legs GROUP BY 1 HAVING day IS NOT NULL
), counted AS (
  SELECT origin, destination, day, count(*) AS n FROM flights JOIN named USING (flight_id) WHERE place = 1 GROUP BY 1, 2, 3
), every AS (
  SELECT r.origin, r.destination, CAST(d.day AS DATE) AS day, coalesce(n, 0) AS n
  FROM (SELECT DISTINCT origin, destination FROM counted) r
  CROSS JOIN (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM counted) d
  LEFT JOIN counted c ON c.origin = r.origin AND c.destination = r.destination AND c.day = d.day
), judged AS (
  SELECT a.origin, a.destination, a.day, a.n, avg(b.n) AS expected
  FROM every a LEFT JOIN every b ON a.origin = b.origin AND a.destination = b.destination
    AND abs(a.day - b.day) IN (7, 14, 21, 28)
  GROUP BY 1, 2, 3, 4
)
SELECT *, CASE WHEN n - expected > 3 * sqrt(expected + 1) THEN 'peak' WHEN expected - n > 3 * sqrt(expected + 1) THEN 'gap' END
FROM judged
