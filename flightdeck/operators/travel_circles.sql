-- Companions of each passenger who are companions of each other.
WITH seats AS (SELECT DISTINCT flight_id, passenger_id FROM legs WHERE flight_id IS NOT NULL AND passenger_id IS NOT NULL),
pairs AS (
  SELECT a.passenger_id AS a, b.passenger_id AS b FROM seats a JOIN seats b USING (flight_id)
  WHERE a.passenger_id <> b.passenger_id GROUP BY 1, 2 HAVING count(*) > 3
), degrees AS (SELECT a, count(*) AS companions FROM pairs GROUP BY 1),
circles AS (
  SELECT x.a, count(*) AS circles FROM pairs x JOIN pairs y ON x.a = y.a AND x.b < y.b JOIN pairs z ON z.a = x.b AND z.b = y.b GROUP BY 1
)
SELECT a AS passenger_id, companions, coalesce(circles, 0) AS circles,
       coalesce(circles, 0) / nullif(companions * (companions - 1) / 2, 0) AS closeness
FROM degrees LEFT JOIN circles USING (a)
