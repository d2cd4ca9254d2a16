SELECT day,
       row_number() OVER (
           PARTITION BY day ORDER BY minutes DESC, dag_id, run_id, task_id
       )::INTEGER AS place,
       dag_id, run_id, task_id, minutes
FROM (
    SELECT *, start_date::DATE AS day, (epoch_us(end_date) - epoch_us(start_date)) / 6e7 AS minutes
    FROM task_instances
    WHERE end_date >= start_date
)
QUALIFY place <= 10
