WITH stretches AS (
    SELECT dag_id, execution_date AS last_date,
           lead(execution_date) OVER (PARTITION BY dag_id ORDER BY execution_date) AS next_date,
           epoch_us(coalesce(next_date, ${export_time})) - epoch_us(execution_date) AS length
    FROM dag_runs
    WHERE starts_with(run_id, 'scheduled__') AND execution_date < ${export_time}
    GROUP BY dag_id, execution_date
),
habits AS (
    SELECT dag_id, length AS usual
    FROM stretches
    WHERE next_date IS NOT NULL
    GROUP BY dag_id, length
    QUALIFY row_number() OVER (PARTITION BY dag_id ORDER BY count(*) DESC, length) = 1
        AND sum(count(*)) OVER (PARTITION BY dag_id) >= 2
)
SELECT dag_id, last_date, next_date, usual / 6e7 AS usual_minutes, length / 6e7 AS hole_minutes
FROM stretches JOIN habits USING (dag_id)
WHERE 2 * length > 3 * usual
