-- uses: day_ahead_errors
SELECT id_foreca, count(*) AS n_hours,
       CASE WHEN count(DISTINCT fact) > 1 THEN 1 - avg(error ** 2) / var_pop(fact) END AS r2
FROM day_ahead_errors
WHERE fact <> 0
GROUP BY id_foreca
