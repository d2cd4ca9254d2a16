WITH messages AS (
    SELECT DISTINCT dag_id, run_id, task_id, finished_at,
           list_filter(
               list_transform(string_split(error, E'\n'), lambda line: trim(line, E' \t\r')),
               lambda line: line <> ''
           )[-1] AS message
    FROM job_results
    WHERE error IS NOT NULL
)
SELECT regexp_replace(
           regexp_replace(coalesce(message, ''), '`[^`]*`', '?', 'g'), '[0-9]+', '#', 'g'
       ) AS signature,
       count(*) AS failures, count(DISTINCT dag_id) AS dags,
       min(finished_at) AS first_seen_at, max(finished_at) AS last_seen_at
FROM messages
GROUP BY ALL
