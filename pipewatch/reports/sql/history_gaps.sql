WITH polls AS (
    SELECT poll_id, dag_id, fetched_at::DATE AS day, entries[1] ->> '$.dag_run_id' AS run_id
    FROM ${run_responses}
),
filled AS (SELECT polled_dag_id AS dag_id, fetched_at::DATE AS day FROM ${polled_tasks}),
lost AS (FROM polls ANTI JOIN filled USING (dag_id, day))
SELECT lost.dag_id, day, count(*) AS polls, count(*) FILTER (run_id IS NULL) AS without_run,
       count(run_id) - count(answer.fetched_at) AS unanswered,
       count(answer.fetched_at) - count(*) FILTER (len(entries) > 0) AS unusable_answers,
       count(*) FILTER (len(entries) > 0) AS answered_another_day
FROM lost LEFT JOIN ${task_responses} answer USING (poll_id, run_id)
GROUP BY ALL
