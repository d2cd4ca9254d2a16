SELECT dag_id, count(*) AS runs,
       count(*) FILTER (end_date > execution_date + INTERVAL 60 MINUTE) AS over_60,
       count(*) FILTER (end_date > execution_date + INTERVAL 120 MINUTE) AS over_120,
       count(*) FILTER (end_date > execution_date + INTERVAL 180 MINUTE) AS over_180,
       nullif(max_execution_minutes, 0) AS current_limit,
       CASE WHEN 20 * over_60 <= runs THEN 60
            WHEN 20 * over_120 <= runs THEN 120
            WHEN 20 * over_180 <= runs THEN 180 END AS suggested_limit
FROM dag_runs LEFT JOIN dag_config USING (dag_id)
WHERE NOT is_backfill AND state = 'success' AND end_date IS NOT NULL
GROUP BY dag_id, max_execution_minutes
