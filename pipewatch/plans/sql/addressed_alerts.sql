-- The alerts of all five checks with their recipients, but without ids and wording.
SELECT alert_type, dag_id, run_id, task_id, ${export_time} AS raised_at,
       CASE WHEN len(recipients) > 0 THEN recipients ELSE ['oncall@ops.example'] END AS recipients
FROM (
    SELECT alert_type, dag_id, run_id, task_id FROM ${monitor_alerts}
    UNION ALL
    SELECT 'deadline', dag_id, run_id, NULL FROM ${deadline_alerts}
    UNION ALL
    SELECT 'job_failure', dag_id, run_id, task_id FROM ${job_failure_alerts}
)
LEFT JOIN dag_config USING (dag_id)
