WITH numbered AS (
    SELECT *, count(*) FILTER (state = 'success') OVER (
                  PARTITION BY dag_id ORDER BY execution_date, run_id
              ) AS successes
    FROM dag_runs
    WHERE NOT is_backfill
),
streaks AS (
    SELECT dag_id, successes + 1 AS successes,
           first(run_id ORDER BY execution_date, run_id) AS first_run_id,
           min(execution_date) AS first_date, count(*) AS failed_runs
    FROM numbered
    WHERE state = 'failed'
    GROUP BY ALL
)
SELECT dag_id, first_run_id, first_date, failed_runs, run_id AS recovered_run_id,
       (epoch_us(execution_date) - epoch_us(first_date)) / 6e7 AS recovery_minutes
FROM streaks LEFT JOIN (FROM numbered WHERE state = 'success') USING (dag_id, successes)
