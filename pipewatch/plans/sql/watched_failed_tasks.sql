-- Failed task instances of watched DAGs, each with its last failure record.
SELECT dag_id, run_id, task_id, attempt, duration, failed_at, max_retries
FROM task_instances
JOIN ${last_failure} USING (dag_id, run_id, task_id)
JOIN dag_config USING (dag_id)
WHERE state = 'failed'
