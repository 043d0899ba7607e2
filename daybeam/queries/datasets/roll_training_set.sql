-- uses: build_training_set, ranked_weather, meter_channel_map
WITH old_actuals AS (
    SELECT gtp, min(dt) AS datetime_msc, round_even(sum(val) / 100, 0) * 100 + 0.0 AS fact
    FROM point_mains
    JOIN meter_channel_map USING (id_pp)
    WHERE verdict = 'used' AND dt BETWEEN TIMESTAMP '2023-03-30' AND TIMESTAMP '2024-03-29 10:00:00'
    GROUP BY gtp, date_trunc('hour', dt)
), old_weather AS (
    SELECT * EXCLUDE (datetime, loadtime, sunrise, sunset, age)
    FROM ranked_weather
    WHERE loadtime BETWEEN TIMESTAMP '2023-03-30' AND TIMESTAMP '2024-03-29 10:00:00'
    QUALIFY age = min(age) OVER (PARTITION BY gtp, datetime_msc)
), yesterday AS (
    SELECT old_weather.*, fact
    FROM old_weather JOIN old_actuals USING (gtp, datetime_msc)
    WHERE fact IS NOT NULL
), today AS (
    -- The columns left out here depend on the key alone.
    SELECT * EXCLUDE (hour, month, def_power) FROM build_training_set
), unchanged AS (
    SELECT * FROM yesterday INTERSECT SELECT * FROM today
)
SELECT gtp, datetime_msc,
       CASE WHEN yesterday.fact IS NULL THEN 'inserted'
            WHEN today.fact IS NULL THEN 'deleted'
            ELSE 'updated' END AS action,
       yesterday.fact AS old_fact, today.fact AS new_fact
FROM yesterday
FULL JOIN today USING (gtp, datetime_msc)
ANTI JOIN unchanged USING (gtp, datetime_msc)
