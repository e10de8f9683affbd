-- Typed legs, one row per raw row.
SELECT * FROM legs
