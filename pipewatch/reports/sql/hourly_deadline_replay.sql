WITH checks AS (
    SELECT *, unnest(generate_series(
                  date_trunc('hour', execution_date),
                  least(next_due, ${export_time}),
                  INTERVAL 1 HOUR
              )) AS checked_at
    FROM ${current_periods}
)
SELECT dag_id, run_id, count(DISTINCT checked_at) AS alerts, min(checked_at) AS first_alert_at,
       max(checked_at) AS last_alert_at
FROM checks JOIN task_instances task USING (dag_id, run_id)
WHERE checked_at >= checks.execution_date AND checked_at IS DISTINCT FROM next_due
  AND timezone('Europe/London', checked_at)::TIME > TIME '10:00:00'
  AND task_id <> 'check_dag_status' AND (task.end_date IS NULL OR task.end_date > checked_at)
GROUP BY ALL
