SELECT dag_id, (generate_subscripts(task_ids, 1) - 1)::INTEGER AS task_index,
       unnest(task_ids) AS task_id
FROM dag_definitions
