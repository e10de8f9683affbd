-- Typed passengers, one row per raw row.
SELECT * FROM people
