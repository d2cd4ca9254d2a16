WITH losses AS (
    SELECT dag_id, run_id, task_id, 'success' AS state, sum(coalesce(duration, 0)) AS lost
    FROM (SELECT DISTINCT * FROM task_failures)
    GROUP BY dag_id, run_id, task_id
)
SELECT dag_id, task_id, count(*) AS instances, count(lost) AS rescued,
       count(*) FILTER (state = 'failed') AS failed, rescued / instances AS flaky_rate,
       sum(lost) AS lost_seconds
FROM task_instances LEFT JOIN losses USING (dag_id, run_id, task_id, state)
WHERE state IN ('success', 'failed')
GROUP BY dag_id, task_id
HAVING rescued > 0
