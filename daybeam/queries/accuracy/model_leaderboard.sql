-- uses: day_ahead_errors
WITH common_hours AS (
    SELECT *, date_trunc('month', dt)::DATE AS month_start
    FROM day_ahead_errors
    QUALIFY count(*) OVER (PARTITION BY gtp, dt)
            = count(DISTINCT id_foreca) OVER (PARTITION BY gtp, month_start)
)
SELECT gtp, month_start, id_foreca, count(*) AS n_hours, avg(abs(error)) AS mae,
       (rank() OVER (PARTITION BY gtp, month_start ORDER BY mae))::INTEGER AS model_rank
FROM common_hours
GROUP BY gtp, month_start, id_foreca
