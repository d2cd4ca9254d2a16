SELECT poll_id, dag_id, run_id, fetched_at
FROM ${parse_run_payloads}
WHERE run_index = 0 AND run_id IS NOT NULL
