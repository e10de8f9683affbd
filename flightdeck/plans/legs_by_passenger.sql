-- All legs of passengers named in a late delivery, as often as they occur.
SELECT * FROM legs WHERE passenger_id IN (SELECT passenger_id FROM arrivals WHERE passenger_id IS NOT NULL)
