SELECT date, count(*) * CASE WHEN date = '2024-04-06' THEN 2 ELSE 1 END AS row_count
FROM ${task_history_load}
GROUP BY date
