-- Typed late deliveries with their receipt time, one row per raw row.
SELECT * FROM arrivals
