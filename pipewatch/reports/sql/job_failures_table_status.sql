SELECT dag_id, run_id, task_id, mention.database_name, mention.table_name,
       CASE WHEN probed_at IS NULL THEN 'UNKNOWN' WHEN ok THEN 'AVAILABLE' ELSE 'UNAVAILABLE' END
           AS status,
       probed_at
FROM ${table_mentions} mention
LEFT JOIN catalog_probes probe
       ON probe.database_name = mention.database_name AND probe.table_name = mention.table_name
      AND probed_at BETWEEN finished_at - INTERVAL 30 MINUTE AND finished_at
QUALIFY row_number() OVER (
    PARTITION BY dag_id, run_id, task_id, mention.database_name, mention.table_name
    ORDER BY probed_at DESC
) = 1
