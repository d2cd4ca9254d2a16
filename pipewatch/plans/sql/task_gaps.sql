SELECT dag_id, run_id, task_index, task_id, lag(task_id) OVER run AS previous_task_id,
       (epoch_us(start_date) - epoch_us(lag(end_date) OVER run)) / 6e7 AS gap_minutes
FROM ${task_slots}
WINDOW run AS (PARTITION BY dag_id, run_id ORDER BY task_index)
QUALIFY gap_minutes IS NOT NULL
