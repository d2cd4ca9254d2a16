WITH newest AS (
    SELECT * FROM catalog_probes
    WHERE probed_at >= ${export_time} - INTERVAL 15 MINUTE AND probed_at < ${export_time}
    QUALIFY row_number() OVER (PARTITION BY database_name, table_name ORDER BY probed_at DESC) = 1
)
SELECT database_name, table_name, CASE WHEN ok THEN 'AVAILABLE' ELSE 'UNAVAILABLE' END AS status,
       ${export_time} AS timestamp
FROM ${catalog_inventory} LEFT JOIN newest USING (database_name, table_name)
