WITH active AS (
    SELECT start_date,
           coalesce(end_date, CASE WHEN state = 'running' THEN ${export_time} END) AS end_date
    FROM task_instances
),
parts AS (
    SELECT hour_start, greatest(start_date, hour_start) AS since,
           least(end_date, hour_start + INTERVAL 1 HOUR) AS until
    FROM (
        SELECT *, unnest(range(date_trunc('hour', start_date), end_date, INTERVAL 1 HOUR))
                      AS hour_start
        FROM active
        WHERE end_date > start_date
    )
),
levels AS (
    SELECT hour_start, sum(change) OVER (PARTITION BY hour_start ORDER BY moment) AS working
    FROM (
        SELECT hour_start, since AS moment, 1 AS change FROM parts
        UNION ALL
        SELECT hour_start, until, -1 FROM parts
    )
),
peaks AS (SELECT hour_start, max(working)::BIGINT AS peak_tasks FROM levels GROUP BY ALL)
SELECT hour_start, count(*) AS active_tasks,
       sum(epoch_us(until) - epoch_us(since)) / 6e7 AS task_minutes, peak_tasks
FROM parts JOIN peaks USING (hour_start)
GROUP BY ALL
