WITH loads AS (
    SELECT DISTINCT gtp, loadtime::DATE AS day FROM weather_history
), landed AS (
    SELECT DISTINCT gtp, loadtime::DATE AS day, true AS has_response
    FROM weather_responses WHERE status = 200
), calendar AS (
    SELECT gtp, unnest(generate_series(min(day), DATE '2024-03-30', INTERVAL 1 DAY))::DATE AS day
    FROM loads GROUP BY gtp
), missing AS (
    SELECT gtp, day, day - (row_number() OVER (PARTITION BY gtp ORDER BY day))::INTEGER AS stretch
    FROM calendar ANTI JOIN loads USING (gtp, day)
)
SELECT gtp, min(day) AS first_date, max(day) AS last_date, count(*)::INTEGER AS n_days,
       count(has_response)::INTEGER AS n_landed
FROM missing LEFT JOIN landed USING (gtp, day)
GROUP BY gtp, stretch
