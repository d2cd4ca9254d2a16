SELECT dag_id, task_id, start_date, coalesce(end_date, fetched_at) AS end_date,
       date_sub('minute', start_date, coalesce(end_date, fetched_at))::FLOAT AS duration,
       state AS status, strftime(fetched_at, '%Y-%m-%d') AS date
FROM ${polled_tasks}
