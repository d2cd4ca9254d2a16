SELECT dag_id, run_id, state, elapsed_minutes, max_execution_minutes AS limit_minutes
FROM (
    SELECT *, (epoch_us(${export_time}) - epoch_us(execution_date)) / 6e7 AS elapsed_minutes
    FROM dag_runs JOIN dag_config USING (dag_id)
)
WHERE NOT is_backfill AND state IS DISTINCT FROM 'success'
  AND max_execution_minutes <> 0 AND elapsed_minutes > max_execution_minutes
