SELECT poll_id, (position - 1)::INTEGER AS run_index, dag_id,
       entry ->> '$.dag_run_id' AS run_id, fetched_at
FROM (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position
    FROM ${run_responses}
)
