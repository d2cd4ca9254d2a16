WITH changes AS (
    SELECT * FROM (SELECT DISTINCT * FROM state_updates WHERE task_id IS NOT NULL)
    WINDOW task AS (PARTITION BY dag_id, run_id, task_id ORDER BY observed_at, update_id)
    QUALIFY row_number() OVER task = 1
         OR state IS DISTINCT FROM lag(state) OVER task
         OR attempt IS DISTINCT FROM lag(attempt) OVER task
)
SELECT dag_id, run_id, task_id, (row_number() OVER periods)::INTEGER AS period_no, state, attempt,
       observed_at AS valid_from, lead(observed_at) OVER periods AS valid_to
FROM changes
WINDOW periods AS (PARTITION BY dag_id, run_id, task_id ORDER BY observed_at, update_id)
