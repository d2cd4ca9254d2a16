-- Each regular run of a watched DAG, with the time at which the next one falls due.
SELECT *,
       lead(execution_date) OVER (PARTITION BY dag_id ORDER BY execution_date, run_id) AS next_due
FROM dag_runs JOIN dag_config USING (dag_id)
WHERE NOT is_backfill
