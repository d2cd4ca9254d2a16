WITH passes AS (SELECT ${export_time} - to_days(age::INTEGER) AS pass FROM range(3) AS ages(age)),
failures AS (
    SELECT 'retries_exhausted' AS alert_type, dag_id, run_id, task_id, failed_at
    FROM ${watched_failed_tasks}
    WHERE attempt > max_retries
    UNION ALL
    SELECT 'job_failure', dag_id, run_id, task_id, finished_at
    FROM job_results
    WHERE error IS NOT NULL
)
SELECT sha256(to_json(struct_pack(alert_type, dag_id, run_id, task_id))::VARCHAR) AS alert_id,
       alert_type, dag_id, run_id, task_id, min(pass) AS raised_at
FROM failures JOIN passes ON failed_at <= pass
GROUP BY alert_type, dag_id, run_id, task_id
