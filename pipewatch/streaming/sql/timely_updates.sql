-- The on-time updates of watched DAGs. Each is the newest of its run or task until `replaced_at`,
-- and times before `horizon` are settled.
SELECT *, (SELECT max(observed_at) - INTERVAL 10 MINUTE FROM state_updates) AS horizon,
       lead(observed_at) OVER (
           PARTITION BY dag_id, run_id, task_id ORDER BY observed_at, update_id
       ) AS replaced_at
FROM state_updates JOIN dag_config USING (dag_id)
WHERE received_at <= observed_at + INTERVAL 10 MINUTE
