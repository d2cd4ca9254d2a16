-- Each table that a failed job's trace names: a lone dot between two names, all between backquotes.
SELECT DISTINCT dag_id, run_id, task_id, finished_at,
       parts[dot - 1] AS database_name, parts[dot + 1] AS table_name
FROM (
    SELECT *, unnest(range(3, len(parts) - 1)) AS dot
    FROM (SELECT *, string_split(error, '`') AS parts FROM job_results)
)
WHERE parts[dot] = '.' AND parts[dot - 1] <> '' AND parts[dot + 1] <> ''
