-- The default as-of time.
SELECT TIMESTAMPTZ '2024-04-08 09:30:00+00'
