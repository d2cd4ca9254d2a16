WITH tasks AS ${polled_tasks}
SELECT poll_id, 'deadline' AS alert_type, NULL::INTEGER AS task_index, polled_dag_id AS dag_id,
       run_id, NULL::VARCHAR AS task_id, count(*)::DOUBLE AS observed, fetched_at AS raised_at
FROM tasks
WHERE end_date IS NULL AND task_id IS DISTINCT FROM 'check_dag_status'
  AND timezone('Europe/London', fetched_at)::TIME > TIME '10:00:00'
GROUP BY poll_id, polled_dag_id, run_id, fetched_at
UNION ALL
SELECT later.poll_id, 'start_gap', later.task_index, later.polled_dag_id, later.run_id,
       later.task_id, (epoch_us(later.start_date) - epoch_us(earlier.end_date)) / 6e7,
       later.fetched_at
FROM tasks later
JOIN tasks earlier ON earlier.poll_id = later.poll_id AND earlier.task_index = later.task_index - 1
WHERE later.start_date > earlier.end_date + INTERVAL 5 MINUTE
