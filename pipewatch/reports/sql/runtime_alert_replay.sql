WITH passes AS (
    SELECT *, unnest(generate_series(
                  date_trunc('hour', execution_date),
                  least(next_due, ${export_time}),
                  INTERVAL 5 MINUTE
              )) AS pass
    FROM ${current_periods}
    WHERE max_execution_minutes <> 0
)
SELECT dag_id, run_id, count(*) AS alerts, min(pass) AS first_alert_at, max(pass) AS last_alert_at
FROM passes
WHERE pass >= execution_date AND pass IS DISTINCT FROM next_due
  AND (state = 'success' AND (end_date IS NULL OR end_date <= pass)) IS NOT TRUE
  AND (epoch_us(pass) - epoch_us(execution_date)) / 6e7 > max_execution_minutes
GROUP BY ALL
