-- The failure records that a snapshot load puts into quarantine.
SELECT DISTINCT *, if(attempt < 1, 'attempt_below_one', 'negative_duration') AS reason
FROM task_failures
WHERE attempt < 1 OR duration < 0
