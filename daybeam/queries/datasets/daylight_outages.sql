-- uses: build_training_set
WITH idle AS (
    SELECT gtp, datetime_msc, solarradiation,
           lag(datetime_msc) OVER (PARTITION BY gtp ORDER BY datetime_msc)
               IS DISTINCT FROM datetime_msc - INTERVAL 1 HOUR AS starts_spell
    FROM build_training_set
    WHERE fact <= 0 AND solarradiation >= 200
), numbered AS (
    SELECT *, sum(starts_spell::INTEGER) OVER (PARTITION BY gtp ORDER BY datetime_msc) AS spell FROM idle
)
SELECT gtp, min(datetime_msc) AS first_dt, max(datetime_msc) AS last_dt, count(*) AS n_hours,
       avg(solarradiation) AS mean_radiation
FROM numbered
GROUP BY gtp, spell
