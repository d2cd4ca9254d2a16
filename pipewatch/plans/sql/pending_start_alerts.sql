SELECT dag_id, run_id, task_id, lag(task_id) OVER run AS previous_task_id,
       (epoch_us(coalesce(start_date, ${export_time})) - epoch_us(lag(end_date) OVER run)) / 6e7
           AS gap_minutes,
       start_date IS NULL AS pending
FROM ${task_slots} SEMI JOIN ${latest_run} USING (dag_id, run_id)
WINDOW run AS (PARTITION BY dag_id, run_id ORDER BY task_index)
QUALIFY gap_minutes > 5
