WITH standings AS NOT MATERIALIZED (
    SELECT *, unnest(range(
                  ceil(epoch_us(observed_at) / 3e8)::BIGINT,
                  ceil(epoch_us(least(replaced_at, horizon)) / 3e8)::BIGINT
              )) AS tick
    FROM ${timely_updates}
),
latest AS (
    SELECT dag_id, run_id, tick, execution_date, run_state, max_execution_minutes
    FROM standings
    WHERE task_id IS NULL AND NOT is_backfill
    QUALIFY row_number() OVER (
        PARTITION BY dag_id, tick ORDER BY execution_date DESC, run_id DESC
    ) = 1
),
checked AS (FROM latest WHERE run_state IS DISTINCT FROM 'success'),
tasks AS (
    SELECT dag_id, run_id, tick, task_id, task_index, start_date, end_date
    FROM standings SEMI JOIN checked USING (dag_id, run_id, tick)
    WHERE task_id IS NOT NULL
),
alerts AS (
    SELECT 'runtime' AS alert_type, dag_id, run_id, NULL::VARCHAR AS task_id, tick
    FROM checked
    WHERE max_execution_minutes <> 0
      AND (tick * 300000000 - epoch_us(execution_date)) / 6e7 > max_execution_minutes
    UNION ALL
    SELECT 'start_gap', dag_id, run_id, later.task_id, tick
    FROM tasks later JOIN tasks earlier USING (dag_id, run_id, tick)
    WHERE earlier.task_index = later.task_index - 1
      AND epoch_us(later.start_date) - epoch_us(earlier.end_date) > 300000000
    UNION ALL
    SELECT 'retries_exhausted', dag_id, run_id, task_id, tick
    FROM standings
    WHERE task_id IS NOT NULL AND state = 'failed' AND attempt > max_retries
)
SELECT alert_type, dag_id, run_id, task_id, to_timestamp(min(tick) * 300) AS raised_at
FROM alerts
GROUP BY alert_type, dag_id, run_id, task_id
