WITH periods AS (
    SELECT *, ok <> lag(ok) OVER probes AS flipped,
           least(lead(probed_at) OVER probes, probed_at + INTERVAL 30 MINUTE, ${export_time})
               AS until
    FROM ${monitored_probes}
    WHERE probed_at < ${export_time}
    WINDOW probes AS (PARTITION BY database_name, table_name ORDER BY probed_at)
),
parts AS (
    SELECT *, epoch_us(least(until, midnight + INTERVAL 1 DAY))
              - epoch_us(greatest(probed_at, midnight)) AS held
    FROM (
        SELECT *, unnest(range(date_trunc('day', probed_at), until, INTERVAL 1 DAY)) AS midnight
        FROM periods
    )
)
SELECT database_name, table_name, midnight::DATE AS day, sum(held) / 6e7 AS covered_minutes,
       coalesce(sum(held) FILTER (ok), 0) / 6e7 AS available_minutes,
       available_minutes / covered_minutes AS uptime,
       count(*) FILTER (flipped AND probed_at >= midnight) AS flips
FROM parts
GROUP BY database_name, table_name, day
