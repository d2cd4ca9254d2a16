SELECT date_trunc('hour', start_date) AS hour_start, count(*) AS handovers,
       count(*) FILTER (gap_minutes > 5) AS late_handovers,
       count(DISTINCT dag_id) FILTER (gap_minutes > 5) AS late_dags,
       median(gap_minutes) AS median_gap, max(gap_minutes) AS max_gap
FROM ${task_gaps} JOIN task_instances USING (dag_id, run_id, task_id)
WHERE gap_minutes >= 0
GROUP BY ALL
