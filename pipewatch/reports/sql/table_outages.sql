SELECT database_name, table_name, min(probed_at) AS down_at, up_at, count(*) AS failed_probes,
       (epoch_us(coalesce(up_at, ${export_time})) - epoch_us(min(probed_at))) / 6e7 AS minutes
FROM (
    SELECT *, min(probed_at) FILTER (ok) OVER (
                  PARTITION BY database_name, table_name ORDER BY probed_at DESC
              ) AS up_at
    FROM ${monitored_probes}
)
WHERE NOT ok
GROUP BY database_name, table_name, up_at
