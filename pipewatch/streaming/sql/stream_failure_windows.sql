SELECT window_start, count(*) FILTER (state = 'success') AS succeeded,
       count(*) FILTER (state = 'failed') AS failed,
       count(*) FILTER (state = 'up_for_retry') AS retried,
       (failed + retried) / count(*) AS failure_share
FROM (
    SELECT state, time_bucket(INTERVAL 5 MINUTE, observed_at) - to_minutes(unnest([0, 5, 10]))
                      AS window_start
    FROM (SELECT DISTINCT * FROM state_updates)
    WHERE task_id IS NOT NULL AND state IN ('success', 'failed', 'up_for_retry')
      AND received_at <= observed_at + INTERVAL 10 MINUTE
)
GROUP BY window_start
