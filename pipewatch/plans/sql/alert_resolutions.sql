WITH alerts AS MATERIALIZED (
    SELECT row_number() OVER () AS alert, alert_type, dag_id, run_id, task_id
    FROM ${addressed_alerts}
),
updates AS (FROM state_updates WHERE observed_at > ${export_time}),
failures AS (
    SELECT 'retries_exhausted' AS alert_type, dag_id, run_id, task_id, failed_at FROM ${last_failure}
    UNION ALL
    SELECT 'job_failure', dag_id, run_id, task_id, finished_at FROM job_results
),
successes AS (
    SELECT dag_id, task_id, observed_at AS succeeded_at FROM updates WHERE state = 'success'
    UNION ALL
    SELECT dag_id, task_id, end_date FROM task_instances WHERE state = 'success'
),
task_ends AS (
    SELECT dag_id, run_id, task_id, min(observed_at) AS ended_at
    FROM updates
    WHERE end_date IS NOT NULL
    GROUP BY ALL
),
events AS (
    SELECT alert, 'recovered' AS resolution, observed_at AS resolved_at
    FROM alerts JOIN updates USING (dag_id, run_id)
    WHERE alert_type IN ('runtime', 'start_gap') AND updates.task_id IS NULL
      AND run_state = 'success'
    UNION ALL
    SELECT alert, 'recovered', max(ended_at)
    FROM (SELECT alert, dag_id, run_id FROM alerts WHERE alert_type = 'deadline')
    JOIN task_instances USING (dag_id, run_id)
    LEFT JOIN task_ends USING (dag_id, run_id, task_id)
    WHERE end_date IS NULL AND task_id <> 'check_dag_status'
    GROUP BY alert
    HAVING count(ended_at) = count(*)
    UNION ALL
    SELECT alert, 'recovered', min(succeeded_at)
    FROM alerts
    JOIN failures USING (alert_type, dag_id, run_id, task_id)
    JOIN successes USING (dag_id, task_id)
    WHERE succeeded_at > failed_at
    GROUP BY alert
    UNION ALL
    SELECT alert, 'superseded', observed_at
    FROM alerts JOIN dag_runs own USING (dag_id, run_id) JOIN updates other USING (dag_id)
    WHERE alert_type IN ('runtime', 'start_gap', 'deadline')
      AND NOT other.is_backfill AND other.run_id <> own.run_id
      AND (other.execution_date, other.run_id) > (own.execution_date, own.run_id)
)
SELECT alert_type, dag_id, run_id, task_id, coalesce(resolution, 'open') AS resolution, resolved_at
FROM alerts LEFT JOIN events USING (alert)
QUALIFY row_number() OVER (PARTITION BY alert ORDER BY resolved_at, resolution) = 1
