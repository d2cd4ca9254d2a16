-- The task instances whose duration is predicted, with their real one.
SELECT dag_id, run_id, task_id, minutes AS actual_minutes
FROM ${timed_tasks}
WHERE execution_date >= '2024-04-01'
