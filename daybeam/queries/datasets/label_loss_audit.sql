-- uses: newest_weather, hourly_actuals
WITH outcomes AS (
    SELECT weather.gtp,
           CASE WHEN weather.gtp NOT IN (SELECT gtp FROM hourly_actuals) THEN 'no_meter'
                WHEN dt IS NULL THEN 'no_reading'
                WHEN dt <> datetime_msc THEN 'time_mismatch'
                WHEN fact IS NULL THEN 'null_fact'
                WHEN fact = 0 THEN 'zero_fact'
                ELSE 'fitted' END AS outcome
    FROM newest_weather AS weather
    LEFT JOIN hourly_actuals AS actual
      ON actual.gtp = weather.gtp AND date_trunc('hour', dt) = date_trunc('hour', datetime_msc)
    WHERE datetime_msc <= TIMESTAMP '2024-03-30 10:00:00'
)
SELECT gtp, outcome, count(*) AS n_hours, count(*) / sum(count(*)) OVER (PARTITION BY gtp) AS share
FROM outcomes
GROUP BY gtp, outcome
