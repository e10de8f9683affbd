-- The ingested table holds every delivery once, converted.
SELECT * FROM arrivals
