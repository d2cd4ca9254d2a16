WITH standings AS (
    SELECT dag_id, run_id, task_id, state, end_date,
           ceil(epoch_us(observed_at) / 3e8)::BIGINT AS from_tick,
           ceil(epoch_us(least(replaced_at, horizon)) / 3e8)::BIGINT AS until_tick
    FROM ${timely_updates}
),
neighbours AS (
    SELECT dag_id, task_id, lead(task_id) OVER (PARTITION BY dag_id ORDER BY task_index) AS next_id
    FROM ${task_order}
),
overdue AS (
    SELECT dag_id, run_id, next_id AS task_id, task_id AS previous_task_id, end_date,
           unnest(range(from_tick, until_tick)) AS tick
    FROM standings JOIN neighbours USING (dag_id, task_id)
    WHERE next_id IS NOT NULL AND end_date IS NOT NULL
),
under_way AS (
    SELECT dag_id, run_id, task_id, from_tick, until_tick FROM standings WHERE state <> 'queued'
)
SELECT dag_id, run_id, task_id, previous_task_id, to_timestamp(min(tick) * 300) AS raised_at,
       arg_min((tick * 300000000 - epoch_us(end_date)) / 6e7, tick) AS waiting_minutes
FROM overdue o ANTI JOIN under_way u
  ON o.dag_id = u.dag_id AND o.run_id = u.run_id AND o.task_id = u.task_id
 AND tick >= from_tick AND tick < until_tick
WHERE tick * 300000000 - epoch_us(end_date) > 300000000
GROUP BY dag_id, run_id, task_id, previous_task_id
