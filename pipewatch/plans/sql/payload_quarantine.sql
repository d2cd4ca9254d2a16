SELECT source, poll_id, run_id, dag_id,
       CASE WHEN trim(coalesce(payload, ''), E' \t\r\n') = '' THEN 'blank'
            WHEN body IS NULL THEN 'not_json'
            WHEN entries IS NULL THEN 'wrong_shape'
            WHEN len(entries) = 0 THEN 'no_entries'
            WHEN source = 'run' AND (entries[1] ->> '$.dag_run_id') IS NULL THEN 'no_run_id'
       END AS reason
FROM (
    SELECT 'run' AS source, * FROM ${run_responses}
    UNION ALL BY NAME
    SELECT 'task' AS source, * FROM ${task_responses}
)
WHERE reason IS NOT NULL
