SELECT dag_id, run_id, count(*) AS unfinished_tasks
FROM task_instances
WHERE end_date IS NULL AND task_id <> 'check_dag_status'
GROUP BY ALL
