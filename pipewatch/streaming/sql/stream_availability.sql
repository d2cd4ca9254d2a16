SELECT database_name, table_name, CASE WHEN ok THEN 'AVAILABLE' ELSE 'UNAVAILABLE' END AS status,
       probed_at AS timestamp
FROM ${monitored_probes}
