SELECT dag_id, run_id, task_id, attempt, duration, max_retries,
       attempt > max_retries AS retries_used_up
FROM ${watched_failed_tasks}
WHERE duration >= max_retries
