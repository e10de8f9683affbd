-- Sequential definition: the running count of legs touching fr numbers the
-- stretches; distinct non-null countries of the other legs per stretch; maximum per passenger.
WITH flagged AS (
  SELECT *, CASE WHEN origin = 'fr' OR destination = 'fr' THEN 1 ELSE 0 END AS hit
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
)
SELECT passenger_id, CAST(max(n) AS INTEGER) AS longest_run FROM sizes GROUP BY 1
