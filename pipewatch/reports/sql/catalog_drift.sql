SELECT database_name, table_name,
       CASE WHEN listed IS NULL THEN 'unlisted'
            WHEN last_probed_at IS NULL THEN 'never_probed'
            ELSE 'stale' END AS finding,
       last_probed_at
FROM (SELECT DISTINCT *, true AS listed FROM catalog_tables)
FULL JOIN (
    SELECT database_name, table_name, max(probed_at) AS last_probed_at
    FROM catalog_probes
    GROUP BY ALL
) USING (database_name, table_name)
WHERE database_name IN (FROM monitored_databases)
  AND (listed AND last_probed_at >= ${export_time} - INTERVAL 60 MINUTE) IS NOT TRUE
