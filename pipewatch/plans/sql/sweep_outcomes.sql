-- Each table's newest probe in each quarter hour.
SELECT database_name, table_name, time_bucket(INTERVAL 15 MINUTE, probed_at) AS sweep, ok
FROM catalog_probes
QUALIFY row_number() OVER (
    PARTITION BY database_name, table_name, sweep ORDER BY probed_at DESC
) = 1
