-- Each distinct task response with its parsed payload and, if it has one, its list of tasks.
SELECT *,
       CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
            WHEN json_type(body, '$.task_instances') = 'ARRAY'
            THEN json_extract(body, '$.task_instances[*]') END AS entries
FROM (SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM task_payloads)
