SELECT dag_id, task_id,
       count(*) FILTER (NOT recent) AS earlier_instances,
       count(*) FILTER (recent) AS recent_instances,
       median(minutes) FILTER (NOT recent) AS earlier_median,
       median(minutes) FILTER (recent) AS recent_median,
       median(micros) FILTER (recent) / median(micros) FILTER (NOT recent) AS slowdown
FROM (SELECT *, start_date >= ${export_time} - INTERVAL 7 DAY AS recent FROM ${timed_tasks})
GROUP BY dag_id, task_id
HAVING earlier_instances >= 3 AND recent_instances >= 3 AND earlier_median > 0 AND slowdown > 1.5
