SELECT dag_id, run_id, task_id, attempt, duration, failed_at
FROM task_failures
QUALIFY row_number() OVER (PARTITION BY dag_id, run_id, task_id ORDER BY attempt DESC) = 1
