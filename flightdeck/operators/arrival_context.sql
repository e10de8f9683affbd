-- Each delivery beside the passenger's last leg of an earlier day.
WITH numbered AS (SELECT *, row_number() OVER () AS n FROM arrivals),
earlier AS (
  SELECT a.n, l.*, row_number() OVER (
    PARTITION BY a.n ORDER BY l.flight_date DESC, l.flight_id DESC NULLS LAST, l.origin DESC NULLS LAST, l.destination DESC NULLS LAST) AS place
  FROM numbered a JOIN (SELECT DISTINCT * FROM legs) l ON l.passenger_id = a.passenger_id AND l.flight_date < a.flight_date
)
SELECT a.passenger_id, a.flight_id, a.origin, a.destination, a.flight_date, a.received_at,
       e.flight_id, e.destination, e.flight_date, CAST(a.flight_date - e.flight_date AS INTEGER), e.destination = a.origin
FROM numbered a LEFT JOIN earlier e ON e.n = a.n AND e.place = 1
