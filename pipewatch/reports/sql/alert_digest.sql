WITH alerts AS (
    SELECT dag_id, failed_at::DATE AS day, false AS is_job
    FROM ${watched_failed_tasks}
    WHERE attempt > max_retries
    UNION ALL
    SELECT dag_id, finished_at::DATE, true
    FROM (SELECT DISTINCT * FROM job_results WHERE error IS NOT NULL) JOIN dag_config USING (dag_id)
),
addresses AS (
    SELECT DISTINCT dag_id, lower(trim(unnest(recipients), ' ')) AS address FROM dag_config
),
per_dag AS (
    SELECT coalesce(address, 'oncall@ops.example') AS recipient, day, dag_id,
           count(*) FILTER (NOT is_job) AS retries, count(*) FILTER (is_job) AS jobs
    FROM alerts LEFT JOIN (FROM addresses WHERE address <> '') USING (dag_id)
    GROUP BY ALL
)
SELECT recipient, day, sum(retries)::BIGINT AS retry_alerts, sum(jobs)::BIGINT AS job_alerts,
       count(*) AS dags, first(dag_id ORDER BY retries + jobs DESC, dag_id) AS noisiest_dag
FROM per_dag
GROUP BY ALL
