WITH marked AS (
    SELECT *, (failed_at <= lag(failed_at) OVER (PARTITION BY dag_id ORDER BY failed_at)
                            + INTERVAL 30 MINUTE) IS NOT TRUE AS opens
    FROM (SELECT DISTINCT * FROM task_failures)
)
SELECT dag_id, burst_start, max(failed_at) AS burst_end, count(*) AS failures,
       count(DISTINCT task_id) AS tasks, sum(coalesce(duration, 0)) AS lost_seconds
FROM (
    SELECT *, max(failed_at) FILTER (opens) OVER (PARTITION BY dag_id ORDER BY failed_at)
                  AS burst_start
    FROM marked
)
GROUP BY dag_id, burst_start
