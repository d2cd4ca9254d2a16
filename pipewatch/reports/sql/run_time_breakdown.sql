WITH worked AS (SELECT * FROM task_instances WHERE end_date > start_date),
changes AS (
    SELECT dag_id, run_id, epoch_us(start_date) AS moment, 1 AS change FROM worked
    UNION ALL
    SELECT dag_id, run_id, epoch_us(end_date), -1 FROM worked
),
levels AS (
    SELECT dag_id, run_id, sum(sum(change)) OVER run AS working,
           lead(moment) OVER run - moment AS held
    FROM changes
    GROUP BY dag_id, run_id, moment
    WINDOW run AS (PARTITION BY dag_id, run_id ORDER BY moment)
)
SELECT dag_id, run_id, sum(held) / 6e7 AS wall_minutes,
       sum(held) FILTER (working > 0) / 6e7 AS busy_minutes,
       coalesce(sum(held) FILTER (working = 0), 0) / 6e7 AS idle_minutes,
       sum(held * working) / 6e7 AS task_minutes, max(working)::BIGINT AS peak_tasks
FROM levels
GROUP BY ALL
