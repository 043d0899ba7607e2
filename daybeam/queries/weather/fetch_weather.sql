WITH answers AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY gtp ORDER BY loadtime, status NULLS FIRST, body NULLS FIRST
           ) AS attempt,
           status IS NULL OR status = 200 OR status >= 400
               OR attempt = count(*) OVER (PARTITION BY gtp) AS ends_asking
    FROM (SELECT DISTINCT * FROM weather_responses WHERE loadtime::DATE = DATE '2024-03-30')
), last_answers AS (
    SELECT * FROM answers WHERE ends_asking QUALIFY attempt = min(attempt) OVER (PARTITION BY gtp)
)
SELECT gtp, coalesce(attempt, 0)::INTEGER AS attempts, loadtime, status, body,
       coalesce(status = 200, false) AS fetched
FROM (SELECT DISTINCT gtp FROM stations WHERE regexp_matches(gtp, 'GVIE|GKZ0|GROZ'))
LEFT JOIN last_answers USING (gtp)
