-- Each distinct poll with its parsed payload and, if it has one, its list of runs.
SELECT *,
       CASE WHEN json_type(body, '$.dag_runs') = 'ARRAY'
            THEN json_extract(body, '$.dag_runs[*]') END AS entries
FROM (SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM run_payloads)
