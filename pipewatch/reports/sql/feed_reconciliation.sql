WITH fed AS (
    SELECT * FROM state_updates
    WHERE task_id IS NOT NULL AND observed_at <= ${export_time}
    QUALIFY row_number() OVER (
        PARTITION BY dag_id, run_id, task_id ORDER BY observed_at DESC, update_id DESC
    ) = 1
)
SELECT dag_id, run_id, task_id,
       CASE WHEN task.execution_date IS NULL THEN 'not_exported'
            WHEN fed.state IS DISTINCT FROM task.state THEN 'state'
            WHEN fed.start_date IS DISTINCT FROM task.start_date
              OR fed.end_date IS DISTINCT FROM task.end_date THEN 'times' END AS difference,
       fed.state AS feed_state, task.state AS exported_state
FROM fed LEFT JOIN task_instances task USING (dag_id, run_id, task_id)
WHERE difference IS NOT NULL
