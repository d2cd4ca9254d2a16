WITH known AS (
    SELECT *, timezone('Europe/London', day + INTERVAL 10 HOUR) AS deadline_at
    FROM (
        SELECT *, unnest(generate_series(observed_at::DATE, horizon::DATE, INTERVAL 1 DAY)) AS day
        FROM ${timely_updates}
    )
    WHERE observed_at <= deadline_at AND deadline_at < horizon
),
current_runs AS (
    SELECT dag_id, deadline_at, run_id
    FROM known
    WHERE NOT is_backfill
    QUALIFY row_number() OVER (
        PARTITION BY dag_id, deadline_at ORDER BY execution_date DESC, run_id DESC
    ) = 1
)
SELECT dag_id, deadline_at, run_id, count(*) AS unfinished_tasks
FROM known JOIN current_runs USING (dag_id, deadline_at, run_id)
WHERE (replaced_at IS NULL OR replaced_at > deadline_at)
  AND task_id <> 'check_dag_status' AND end_date IS NULL
GROUP BY ALL
