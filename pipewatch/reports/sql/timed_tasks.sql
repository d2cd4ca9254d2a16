-- Successful instances with plausible times, and their length.
SELECT *, epoch_us(end_date) - epoch_us(start_date) AS micros, micros / 6e7 AS minutes
FROM task_instances
WHERE state = 'success' AND end_date >= start_date
