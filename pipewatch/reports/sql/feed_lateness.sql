SELECT date_trunc('hour', observed_at) AS hour_start, count(*) AS updates,
       count(*) FILTER (minutes > 10) AS late_updates,
       count(DISTINCT dag_id) FILTER (minutes > 10) AS late_dags,
       median(minutes) AS median_minutes, max(minutes) AS max_minutes
FROM (
    SELECT DISTINCT *, (epoch_us(received_at) - epoch_us(observed_at)) / 6e7 AS minutes
    FROM state_updates
)
GROUP BY ALL
