WITH applied AS (
    SELECT dag_id, run_id, task_id, state, start_date, end_date, observed_at AS updated_at
    FROM state_updates
    WHERE task_id IS NOT NULL AND observed_at > ${export_time}
    QUALIFY row_number() OVER (
        PARTITION BY dag_id, run_id, task_id ORDER BY observed_at DESC, update_id DESC
    ) = 1
)
SELECT * FROM applied
UNION ALL
SELECT dag_id, run_id, task_id, state, start_date, end_date, ${export_time}
FROM task_instances ANTI JOIN applied USING (dag_id, run_id, task_id)
