WITH successes AS (
    SELECT dag_id, max(execution_date) AS last_success_date
    FROM dag_runs
    WHERE NOT is_backfill AND state = 'success'
    GROUP BY ALL
)
SELECT dag_id, run_id, run.execution_date, run.state, count(task.task_id) AS tasks,
       count(task.end_date) AS ended_tasks, count(*) FILTER (task.state = 'failed') AS failed_tasks,
       last_success_date, run_id IS NOT NULL AND run.state IS DISTINCT FROM 'success' AS needs_check
FROM dag_config
LEFT JOIN ${latest_run} run USING (dag_id)
LEFT JOIN task_instances task USING (dag_id, run_id)
LEFT JOIN successes USING (dag_id)
GROUP BY ALL
