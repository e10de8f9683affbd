-- Share of each first-flight month's passengers who fly in later months.
WITH used AS (
  SELECT DISTINCT passenger_id, date_trunc('month', flight_date)::DATE AS m FROM legs
  WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL AND flight_date IS NOT NULL
), firsts AS (SELECT passenger_id, min(m) AS cohort FROM used GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT cohort, CAST(date_diff('month', cohort, m) AS INTEGER) AS months_later, count(*) AS passengers,
       cohort_size, count(*) / cohort_size AS share
FROM used JOIN firsts USING (passenger_id) JOIN sizes USING (cohort) GROUP BY cohort, m, cohort_size
