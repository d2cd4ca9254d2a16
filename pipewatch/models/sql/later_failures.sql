-- The task instances whose failure risk is predicted, with their real outcome.
SELECT dag_id, run_id, task_id, count(attempt) > 0 AS had_failure
FROM task_instances LEFT JOIN task_failures USING (dag_id, run_id, task_id)
WHERE state IN ('success', 'failed') AND execution_date >= '2024-04-01'
GROUP BY ALL
