WITH culprits AS (
    SELECT dag_id, run_id, task_id, end_date AS failed_at, attempt AS attempts
    FROM task_instances LEFT JOIN ${last_failure} USING (dag_id, run_id, task_id)
    WHERE state = 'failed'
    QUALIFY row_number() OVER (
        PARTITION BY dag_id, run_id ORDER BY end_date NULLS LAST, task_id
    ) = 1
)
SELECT dag_id, run_id, culprits.task_id, failed_at, attempts,
       count(*) FILTER (task.state = 'failed') AS failed_tasks,
       count(*) FILTER (task.state = 'upstream_failed') AS blocked_tasks
FROM dag_runs
LEFT JOIN culprits USING (dag_id, run_id)
LEFT JOIN task_instances task USING (dag_id, run_id)
WHERE dag_runs.state = 'failed'
GROUP BY ALL
