SELECT dag_id, week_start,
       count(*) FILTER (NOT is_backfill AND state = 'success') AS succeeded,
       count(*) FILTER (NOT is_backfill AND state = 'failed') AS failed,
       count(*) FILTER (NOT is_backfill) - succeeded - failed AS undecided,
       count(*) FILTER (is_backfill) AS backfills,
       succeeded / nullif(succeeded + failed, 0) AS success_rate
FROM (SELECT *, date_trunc('week', execution_date)::DATE AS week_start FROM dag_runs)
GROUP BY CUBE (dag_id, week_start)
HAVING count(*) > 0
