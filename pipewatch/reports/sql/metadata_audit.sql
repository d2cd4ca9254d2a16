SELECT 'run_missing' AS finding, dag_id, run_id, NULL::VARCHAR AS task_id
FROM task_instances ANTI JOIN dag_runs USING (dag_id, run_id)
UNION
SELECT 'run_empty', dag_id, run_id, NULL
FROM dag_runs ANTI JOIN task_instances USING (dag_id, run_id)
UNION
SELECT 'instance_missing', dag_id, run_id, task_id
FROM task_failures ANTI JOIN task_instances USING (dag_id, run_id, task_id)
UNION
SELECT 'failure_unrecorded', dag_id, run_id, task_id
FROM task_instances ANTI JOIN task_failures USING (dag_id, run_id, task_id)
WHERE state = 'failed'
UNION
SELECT 'failed_in_successful_run', dag_id, run_id, task_id
FROM task_instances task JOIN dag_runs run USING (dag_id, run_id)
WHERE task.state = 'failed' AND run.state = 'success'
UNION
SELECT 'end_missing', dag_id, run_id, task_id
FROM task_instances
WHERE state IN ('success', 'failed') AND end_date IS NULL
UNION
SELECT 'ends_before_start', dag_id, run_id, task_id
FROM task_instances
WHERE end_date < start_date
