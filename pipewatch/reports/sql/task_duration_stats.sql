SELECT dag_id, task_id, count(*) AS instances, avg(minutes) AS mean_minutes,
       quantile_cont(minutes, 0.5) AS median_minutes, quantile_cont(minutes, 0.95) AS p95_minutes,
       max(minutes) AS max_minutes
FROM ${timed_tasks}
GROUP BY ALL
