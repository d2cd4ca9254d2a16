SELECT dag_id, run_id, task_id, attempt, max_retries, log_url
FROM ${watched_failed_tasks} JOIN ${task_log_links} USING (dag_id, run_id, task_id)
WHERE attempt > max_retries
