SELECT DISTINCT dag_id, run_id, task_id,
       CASE WHEN len(recipients) > 0 THEN recipients ELSE ['oncall@ops.example'] END AS recipients,
       '[monitor] A cluster job failed' AS subject,
       '<pre>' || replace(replace(replace(error, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
           || '</pre>' AS html_content
FROM job_results LEFT JOIN dag_config USING (dag_id)
WHERE error IS NOT NULL
