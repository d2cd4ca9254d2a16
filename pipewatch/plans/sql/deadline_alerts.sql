SELECT dag_id, run_id, unfinished_tasks, ${export_time} AS raised_at
FROM ${unfinished_by_run}
JOIN ${latest_run} USING (dag_id, run_id)
JOIN dag_config USING (dag_id)
WHERE timezone('Europe/London', ${export_time})::TIME > TIME '10:00:00'
