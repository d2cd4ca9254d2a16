WITH usual AS (
    SELECT dag_id, task_id, median(minutes) AS usual_minutes FROM ${timed_tasks} GROUP BY ALL
),
active AS (
    SELECT *, (epoch_us(${export_time}) - epoch_us(start_date)) / 6e7 AS running_minutes
    FROM task_instances
    WHERE state = 'running' AND end_date IS NULL
)
SELECT dag_id, run_id, task_id, running_minutes, usual_minutes
FROM active LEFT JOIN usual USING (dag_id, task_id)
WHERE running_minutes > 60 AND (usual_minutes IS NULL OR running_minutes > 3 * usual_minutes)
