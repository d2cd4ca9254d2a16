SELECT dag_id, run_id, execution_date, state
FROM dag_runs
WHERE NOT is_backfill
QUALIFY row_number() OVER (PARTITION BY dag_id ORDER BY execution_date DESC, run_id DESC) = 1
