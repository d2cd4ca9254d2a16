-- The runs whose overrun risk is predicted, with their real outcome.
SELECT dag_id, run_id, (state = 'success' AND end_date <= limit_time) IS NOT TRUE AS overran
FROM (
    SELECT *, execution_date + to_minutes(max_execution_minutes) AS limit_time
    FROM dag_runs JOIN dag_config USING (dag_id)
)
WHERE NOT is_backfill AND max_execution_minutes > 0
  AND execution_date >= '2024-04-01' AND limit_time <= ${export_time}
