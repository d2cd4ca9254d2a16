-- One typed row per entry of a task response.
SELECT poll_id, run_id, (position - 1)::INTEGER AS task_index,
       entry ->> '$.dag_id' AS dag_id,
       entry ->> '$.task_id' AS task_id,
       try_cast(entry ->> '$.start_date' AS TIMESTAMPTZ) AS start_date,
       try_cast(entry ->> '$.end_date' AS TIMESTAMPTZ) AS end_date,
       entry ->> '$.state' AS state,
       polled_dag_id, fetched_at
FROM (
    SELECT poll_id, run_id, dag_id AS polled_dag_id, fetched_at,
           unnest(entries) AS entry, generate_subscripts(entries, 1) AS position
    FROM ${task_responses}
)
