WITH longest AS (
    SELECT dag_id, run_id, max(gap_minutes) AS minutes
    FROM ${task_gaps} JOIN dag_runs USING (dag_id, run_id)
    WHERE NOT is_backfill AND state = 'success'
    GROUP BY ALL
)
SELECT dag_id, count(*) AS runs, count(*) FILTER (minutes > 5) AS alerting_runs,
       max(minutes) AS max_gap_minutes,
       greatest(ceil(quantile_cont(minutes, 0.95)), 1)::BIGINT AS suggested_limit
FROM longest
GROUP BY dag_id
