WITH down AS (
    SELECT database_name, sweep, count(*) FILTER (ok IS NOT TRUE) AS tables_down
    FROM ${sweep_outcomes} JOIN monitored_databases USING (database_name)
    GROUP BY database_name, sweep
    HAVING tables_down > count(*) / 2
),
marked AS (
    SELECT *, lag(sweep) OVER (PARTITION BY database_name ORDER BY sweep)
              IS DISTINCT FROM sweep - INTERVAL 15 MINUTE AS opens
    FROM down
)
SELECT database_name, down_from, max(sweep) + INTERVAL 15 MINUTE AS down_until,
       max(tables_down) AS peak_tables_down
FROM (
    SELECT *,
           max(sweep) FILTER (opens) OVER (PARTITION BY database_name ORDER BY sweep) AS down_from
    FROM marked
)
GROUP BY database_name, down_from
