SELECT dag_id, run_id, task_index, task_id, task.execution_date IS NOT NULL AS has_instance,
       task.state, task.start_date, task.end_date
FROM dag_runs
JOIN ${task_order} USING (dag_id)
LEFT JOIN task_instances task USING (dag_id, run_id, task_id)
