-- The measures by which DAGs are clustered.
SELECT dag_id, count(*) AS runs,
       avg(epoch_us(end_date) - epoch_us(start_date)) / 6e7 AS mean_minutes,
       avg((state = 'failed')::INTEGER) AS failure_rate
FROM dag_runs
WHERE NOT is_backfill AND state IN ('success', 'failed') AND end_date >= start_date
GROUP BY dag_id
