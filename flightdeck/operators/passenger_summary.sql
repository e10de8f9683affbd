-- One profile per passenger: legs, distinct flights, first and last day, countries, longest uk-free run.
WITH flagged AS (
  SELECT *, CASE WHEN origin = 'uk' OR destination = 'uk' THEN 1 ELSE 0 END AS hit
  FROM legs WHERE passenger_id IS NOT NULL
), stretches AS (
  SELECT *, sum(hit) OVER (
    PARTITION BY passenger_id
    ORDER BY flight_date NULLS FIRST, flight_id NULLS FIRST, origin NULLS FIRST, destination NULLS FIRST
    ROWS UNBOUNDED PRECEDING) AS stretch
  FROM flagged
), sizes AS (
  SELECT passenger_id, count(DISTINCT CASE WHEN hit = 0 THEN country END) AS n
  FROM (SELECT passenger_id, stretch, hit, unnest([origin, destination]) AS country FROM stretches)
  GROUP BY passenger_id, stretch
), runs AS (
  SELECT passenger_id, CAST(max(n) AS INTEGER) AS longest_run FROM sizes GROUP BY 1
), basic AS (
  SELECT passenger_id, count(flight_id) AS num_flights, count(DISTINCT flight_id) AS distinct_flights,
         min(flight_date) AS first_date, max(flight_date) AS last_date
  FROM legs WHERE passenger_id IS NOT NULL GROUP BY 1
), countries AS (
  SELECT passenger_id, count(DISTINCT country) AS countries
  FROM (SELECT passenger_id, unnest([origin, destination]) AS country FROM legs WHERE passenger_id IS NOT NULL)
  GROUP BY 1
)
SELECT b.passenger_id, b.num_flights, b.distinct_flights, b.first_date, b.last_date,
       COALESCE(c.countries, 0) AS countries, r.longest_run
FROM basic b LEFT JOIN countries c USING (passenger_id) LEFT JOIN runs r USING (passenger_id)
