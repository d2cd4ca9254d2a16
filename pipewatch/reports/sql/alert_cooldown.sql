WITH RECURSIVE records AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY dag_id ORDER BY failed_at, run_id, task_id, attempt
           ) AS n,
           count(*) OVER (PARTITION BY dag_id) AS total
    FROM (SELECT DISTINCT * FROM task_failures) SEMI JOIN dag_config USING (dag_id)
),
sent AS (
    SELECT dag_id, n, failed_at FROM records WHERE n = 1
    UNION ALL
    SELECT dag_id, min(records.n), min(records.failed_at)
    FROM sent JOIN records USING (dag_id)
    WHERE records.failed_at >= sent.failed_at + INTERVAL 60 MINUTE
    GROUP BY dag_id
)
SELECT dag_id, failed_at AS sent_at, run_id, task_id, attempt,
       lead(n, 1, total + 1) OVER (PARTITION BY dag_id ORDER BY n) - n - 1 AS suppressed
FROM records SEMI JOIN sent USING (dag_id, n)
