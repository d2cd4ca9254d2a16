SELECT poll_id, run_id, task_index, dag_id, task_id, start_date, end_date, state
FROM ${listed_tasks}
