-- uses: counted_readings, hourly_actuals
WITH stored AS (
    SELECT gtp, date_trunc('hour', dt) AS hour_start, round_even(sum(val) / 100, 0) * 100 AS fact
    FROM counted_readings
    WHERE dt < TIMESTAMP '2024-03-27 09:15:00'
    GROUP BY ALL
)
SELECT merged.gtp, date_trunc('hour', merged.dt) AS hour_start, merged.dt, merged.fact,
       CASE WHEN stored.gtp IS NULL THEN 'inserted'
            WHEN stored.fact IS DISTINCT FROM merged.fact THEN 'updated'
            ELSE 'kept' END AS action
FROM hourly_actuals AS merged
LEFT JOIN stored ON stored.gtp = merged.gtp AND stored.hour_start = date_trunc('hour', merged.dt)
