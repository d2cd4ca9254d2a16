-- Form encoding differs from url_encode in three characters: the space, * and ~.
SELECT DISTINCT dag_id, run_id, task_id, execution_date,
       replace(replace(replace(
           'https://flow.example/log?dag_id=' || url_encode(dag_id)
           || '&task_id=' || url_encode(task_id)
           || '&execution_date='
           || url_encode(strftime(execution_date, '%Y-%m-%dT%H:%M:%S.%f+00:00'))
           || '&format=file', '%20', '+'), '%2A', '*'), '~', '%7E') AS log_url
FROM state_updates JOIN dag_config USING (dag_id)
WHERE task_id IS NOT NULL AND state = 'failed' AND attempt > max_retries
