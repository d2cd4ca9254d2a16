SELECT dag_id, run_id, task_id, previous_task_id, gap_minutes
FROM ${task_gaps}
WHERE gap_minutes > 5
