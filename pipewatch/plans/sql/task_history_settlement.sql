WITH outcomes AS (
    SELECT dag_id, task_id, start_date, 'running' AS status, end_date AS real_end, state
    FROM task_instances
    WHERE state IN ('success', 'failed') AND end_date >= start_date
    QUALIFY count(*) OVER (PARTITION BY dag_id, task_id, start_date) = 1
)
SELECT dag_id, task_id, start_date, coalesce(real_end, end_date) AS end_date,
       coalesce(date_sub('minute', start_date, real_end)::FLOAT, duration) AS duration,
       coalesce(state, status) AS status, date
FROM ${task_history_load} LEFT JOIN outcomes USING (dag_id, task_id, start_date, status)
