WITH numbered AS (
    SELECT *, timestamp < date_trunc('day', ${export_time}) AS archived,
           row_number() OVER (PARTITION BY database_name, table_name ORDER BY timestamp)
           - row_number() OVER (PARTITION BY database_name, table_name, status ORDER BY timestamp)
               AS period
    FROM ${availability_backfill}
)
SELECT database_name, table_name, status, min(timestamp) AS first_at, max(timestamp) AS last_at,
       count(*) AS reports, archived
FROM numbered
GROUP BY database_name, table_name, status, archived, if(archived, period, epoch_us(timestamp))
