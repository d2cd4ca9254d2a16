SELECT tasks.dag_id, task_id, start_date, coalesce(end_date, tasks.fetched_at) AS end_date,
       date_sub('minute', start_date, coalesce(end_date, tasks.fetched_at))::FLOAT AS duration,
       state AS status, strftime(polls.fetched_at::DATE - 1, '%Y-%m-%d') AS date
FROM ${listed_tasks} tasks JOIN ${first_listed_run} polls USING (poll_id, run_id)
