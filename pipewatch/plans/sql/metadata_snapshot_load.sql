WITH judged AS (
    SELECT 'dag_runs' AS relation, execution_date::DATE AS day, count(*) AS copies,
           (end_date < start_date) IS TRUE AS rejected
    FROM dag_runs GROUP BY dag_id, run_id, day, rejected
    UNION ALL
    SELECT 'task_instances', execution_date::DATE AS day, count(*),
           (end_date < start_date) IS TRUE AS rejected
    FROM task_instances GROUP BY dag_id, run_id, task_id, day, rejected
    UNION ALL
    SELECT 'task_failures', failed_at::DATE AS day, count(*),
           (attempt < 1 OR duration < 0) IS TRUE AS rejected
    FROM task_failures GROUP BY dag_id, run_id, task_id, attempt, day, rejected
)
SELECT relation, day, sum(copies)::BIGINT AS rows_read, sum(copies - 1)::BIGINT AS rows_repeated,
       count(*) FILTER (rejected) AS rows_rejected, count(*) FILTER (NOT rejected) AS rows_stored
FROM judged
GROUP BY ALL
