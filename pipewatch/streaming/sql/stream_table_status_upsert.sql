SELECT database_name, table_name,
       CASE WHEN arg_max(ok, probed_at) THEN 'AVAILABLE' ELSE 'UNAVAILABLE' END AS status,
       max(probed_at) AS checked_at, max(probed_at) FILTER (ok) AS last_available_at,
       max(probed_at) FILTER (NOT ok) AS last_unavailable_at
FROM ${monitored_probes}
GROUP BY database_name, table_name
