-- Every leg of the history, then each delivered leg that it lacks (nulls equal), with its first receipt.
SELECT passenger_id, flight_id, origin, destination, flight_date, NULL::TIMESTAMP AS received_at, false AS added
FROM legs
UNION ALL
SELECT passenger_id, flight_id, origin, destination, flight_date, min(received_at), true
FROM arrivals a
WHERE NOT EXISTS (
  SELECT 1 FROM legs l
  WHERE l.passenger_id IS NOT DISTINCT FROM a.passenger_id AND l.flight_id IS NOT DISTINCT FROM a.flight_id
    AND l.origin IS NOT DISTINCT FROM a.origin AND l.destination IS NOT DISTINCT FROM a.destination
    AND l.flight_date IS NOT DISTINCT FROM a.flight_date)
GROUP BY ALL
