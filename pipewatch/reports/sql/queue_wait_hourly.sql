WITH attempts AS (
    SELECT dag_id, min(observed_at) FILTER (state = 'queued') AS queued_at,
           last(start_date ORDER BY observed_at, update_id)
               FILTER (state <> 'queued' AND start_date IS NOT NULL) AS started_at
    FROM state_updates
    WHERE task_id IS NOT NULL
    GROUP BY dag_id, run_id, task_id, attempt
)
SELECT date_trunc('hour', started_at) AS hour_start, count(*) AS attempts,
       count(*) FILTER (minutes > 5) AS late_attempts,
       count(DISTINCT dag_id) FILTER (minutes > 5) AS late_dags,
       median(minutes) AS median_wait, max(minutes) AS max_wait
FROM (
    SELECT *, greatest(epoch_us(started_at) - epoch_us(queued_at), 0) / 6e7 AS minutes
    FROM attempts
    WHERE queued_at IS NOT NULL AND started_at IS NOT NULL
)
GROUP BY ALL
