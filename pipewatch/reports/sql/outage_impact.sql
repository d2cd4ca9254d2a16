SELECT database_name, table_name, down_at, up_at, count(*) AS failed_jobs,
       count(DISTINCT dag_id) AS dags, min(finished_at) AS first_failure_at
FROM ${table_outages} JOIN ${table_mentions} USING (database_name, table_name)
WHERE finished_at >= down_at AND (up_at IS NULL OR finished_at < up_at)
GROUP BY ALL
