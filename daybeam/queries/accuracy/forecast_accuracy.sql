-- uses: day_ahead_errors
WITH grouped AS (
    SELECT 'station' AS level, id_foreca, gtp, fact, error FROM day_ahead_errors
    UNION ALL
    SELECT 'fleet', id_foreca, 'ALL', fact, error FROM day_ahead_errors
)
SELECT level, id_foreca, gtp, count(*) AS n_hours, avg(error) AS bias, avg(abs(error)) AS mae,
       sqrt(avg(error ** 2)) AS rmse,
       CASE WHEN count(DISTINCT fact) > 1 THEN 1 - sum(error ** 2) / sum(deviation ** 2) END AS r2
FROM (SELECT *, fact - avg(fact) OVER (PARTITION BY level, id_foreca, gtp) AS deviation FROM grouped)
GROUP BY level, id_foreca, gtp
