WITH findings AS (
    SELECT dag_id, run_id, task_id, 'missing' AS finding FROM ${task_slots} WHERE NOT has_instance
    UNION ALL
    SELECT dag_id, run_id, task_id, 'undeclared'
    FROM task_instances JOIN dag_definitions USING (dag_id)
    WHERE list_contains(task_ids, task_id) IS NOT TRUE
)
SELECT dag_id, task_id, finding, count(*) AS runs, min(execution_date) AS first_date,
       max(execution_date) AS last_date
FROM findings JOIN dag_runs USING (dag_id, run_id)
GROUP BY ALL
