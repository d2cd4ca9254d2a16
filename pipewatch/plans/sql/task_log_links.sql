-- Form encoding differs from url_encode in three characters: the space, * and ~.
SELECT dag_id, run_id, task_id,
       replace(replace(replace(
           'https://flow.example/log?dag_id=' || url_encode(dag_id)
           || '&task_id=' || url_encode(task_id)
           || '&execution_date='
           || url_encode(strftime(execution_date, '%Y-%m-%dT%H:%M:%S.%f+00:00'))
           || '&format=file', '%20', '+'), '%2A', '*'), '~', '%7E') AS log_url,
       ltrim(replace(log_filepath, '/srv/flow/logs', ''), '/') AS relative_path
FROM task_instances
