WITH usual AS (
    SELECT dag_id, task_id, ceil(median(micros))::BIGINT AS micros FROM ${timed_tasks} GROUP BY ALL
),
open AS (
    SELECT dag_id, run_id, task_id, micros,
           if(state = 'running', greatest(epoch_us(${export_time}) - epoch_us(start_date), 0), 0)
               AS spent
    FROM ${task_slots} LEFT JOIN usual USING (dag_id, task_id)
    WHERE state IS NULL OR state NOT IN ('success', 'failed', 'skipped', 'upstream_failed')
)
SELECT dag_id, run_id, count(task_id) AS open_tasks,
       count(task_id) - count(micros) AS untimed_tasks,
       ${export_time} + to_microseconds(sum(greatest(micros - spent, 0))::BIGINT) AS expected_end,
       nullif(max_execution_minutes, 0) AS limit_minutes,
       ${export_time} + to_microseconds(sum(greatest(micros - spent, 0))::BIGINT)
           > execution_date + to_minutes(limit_minutes) AS will_overrun
FROM dag_runs LEFT JOIN open USING (dag_id, run_id) LEFT JOIN dag_config USING (dag_id)
WHERE NOT is_backfill AND state = 'running'
GROUP BY dag_id, run_id, execution_date, max_execution_minutes
