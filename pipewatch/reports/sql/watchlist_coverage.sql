WITH activity AS (
    SELECT dag_id, count(*) AS runs, count(*) FILTER (state = 'failed') AS failed_runs
    FROM dag_runs
    WHERE NOT is_backfill
    GROUP BY ALL
),
findings AS (
    SELECT dag_id, 'unwatched' AS finding FROM activity ANTI JOIN dag_config USING (dag_id)
    UNION ALL
    SELECT dag_id, 'no_runs' FROM dag_config ANTI JOIN activity USING (dag_id)
    UNION ALL
    SELECT dag_id, 'no_limit' FROM dag_config WHERE coalesce(max_execution_minutes, 0) = 0
    UNION ALL
    SELECT dag_id, 'no_task_list' FROM dag_config ANTI JOIN ${task_order} USING (dag_id)
)
SELECT dag_id, finding, coalesce(runs, 0) AS runs, coalesce(failed_runs, 0) AS failed_runs
FROM findings LEFT JOIN activity USING (dag_id)
