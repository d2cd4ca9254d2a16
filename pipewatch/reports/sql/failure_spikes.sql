WITH hourly AS (
    SELECT date_trunc('hour', failed_at) AS hour_start, count(*) AS failures,
           count(DISTINCT dag_id) AS dags
    FROM (SELECT DISTINCT * FROM task_failures)
    GROUP BY ALL
)
SELECT judged.hour_start, judged.failures,
       median(coalesce(earlier.failures, 0))::BIGINT AS usual_failures, judged.dags
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS age FROM hourly) judged
LEFT JOIN hourly earlier ON earlier.hour_start = judged.hour_start - to_days(age)
WHERE judged.hour_start >= (SELECT min(hour_start) FROM hourly) + INTERVAL 7 DAY
GROUP BY judged.hour_start, judged.failures, judged.dags
HAVING judged.failures >= 3 AND judged.failures > 3 * usual_failures
