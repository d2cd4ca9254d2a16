SELECT polled_dag_id AS dag_id, run_id, task_id, state AS status, start_date, end_date,
       min(fetched_at) OVER task AS first_seen_at, fetched_at AS last_seen_at
FROM ${listed_tasks}
WHERE task_id IS NOT NULL
WINDOW task AS (PARTITION BY polled_dag_id, run_id, task_id)
QUALIFY row_number() OVER (task ORDER BY fetched_at DESC, poll_id DESC, task_index DESC) = 1
