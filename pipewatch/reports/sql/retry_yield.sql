WITH used AS (
    SELECT max_retries, state, attempt + (state = 'success')::INTEGER AS made
    FROM task_instances JOIN ${last_failure} USING (dag_id, run_id, task_id)
    WHERE state IN ('success', 'failed')
)
SELECT max_retries, attempts, count(*) AS reached,
       count(*) FILTER (made = attempts AND state = 'success') AS succeeded,
       count(*) FILTER (made = attempts AND state = 'failed') AS gave_up,
       succeeded / reached AS success_rate
FROM (SELECT DISTINCT max_retries, made AS attempts FROM used) JOIN used USING (max_retries)
WHERE made >= attempts
GROUP BY max_retries, attempts
