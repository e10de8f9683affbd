-- Top 100 passengers by longest uk-free run (ties to the smaller id), with every matching passengers row.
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
), top AS (
  SELECT * FROM runs ORDER BY longest_run DESC, passenger_id LIMIT 100
)
SELECT t.passenger_id, t.longest_run, p.first_name, p.last_name
FROM top t JOIN people p ON p.passenger_id = t.passenger_id
