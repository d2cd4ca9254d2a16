WITH outcomes AS ${sweep_outcomes},
expected AS (
    SELECT *, unnest((SELECT list(DISTINCT sweep) FROM outcomes)) AS sweep
    FROM ${catalog_inventory}
)
SELECT database_name, table_name, CASE WHEN ok THEN 'AVAILABLE' ELSE 'UNAVAILABLE' END AS status,
       sweep + INTERVAL 15 MINUTE AS timestamp
FROM expected LEFT JOIN outcomes USING (database_name, table_name, sweep)
