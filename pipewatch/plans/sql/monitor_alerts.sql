WITH checked AS (
    SELECT dag_id, run_id
    FROM ${latest_run} JOIN dag_config USING (dag_id)
    WHERE state IS DISTINCT FROM 'success'
)
SELECT 'start_gap' AS alert_type, dag_id, run_id, task_id, previous_task_id,
       gap_minutes AS observed, 5::DOUBLE AS threshold
FROM ${start_gap_alerts} JOIN checked USING (dag_id, run_id)
UNION ALL
SELECT 'runtime', dag_id, run_id, NULL, NULL, elapsed_minutes, limit_minutes
FROM ${runtime_alerts} JOIN checked USING (dag_id, run_id)
UNION ALL
SELECT 'retries_exhausted', dag_id, run_id, task_id, NULL, attempt, max_retries
FROM ${retry_alerts}
