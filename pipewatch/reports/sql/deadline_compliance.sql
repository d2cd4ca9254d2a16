WITH due AS (
    SELECT dag_id, run_id, execution_date, timezone('Europe/London', execution_date)::DATE AS day,
           timezone('Europe/London', day + TIME '10:00:00') AS deadline
    FROM dag_runs JOIN dag_config USING (dag_id)
    WHERE NOT is_backfill
),
judged AS (
    SELECT day, bool_or(task_id IS NOT NULL AND end_date IS NULL) AS unfinished,
           max(epoch_us(end_date) - epoch_us(deadline)) FILTER (end_date > deadline) / 6e7 AS delay
    FROM due
    LEFT JOIN (FROM task_instances WHERE task_id <> 'check_dag_status') USING (dag_id, run_id)
    WHERE due.execution_date < deadline AND deadline < ${export_time}
    GROUP BY day, dag_id, run_id
)
SELECT day, count(*) AS runs, count(*) FILTER (unfinished OR delay IS NOT NULL) AS missed,
       count(*) FILTER (unfinished) AS never_finished,
       max(delay) FILTER (NOT unfinished) AS worst_delay_minutes
FROM judged
GROUP BY day
