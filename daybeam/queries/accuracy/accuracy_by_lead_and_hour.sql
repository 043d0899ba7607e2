-- uses: hourly_actuals
WITH pairs AS (
    SELECT id_foreca, (dt::DATE - load_time::DATE)::INTEGER AS lead_days, dt, value - fact AS error
    FROM published_forecasts
    JOIN hourly_actuals USING (gtp, dt)
    WHERE value IS NOT NULL AND fact IS NOT NULL AND lead_days >= 1
    QUALIFY row_number() OVER (
        PARTITION BY gtp, dt, id_foreca, lead_days ORDER BY load_time DESC, value DESC
    ) = 1
)
SELECT id_foreca, lead_days, hour(dt)::INTEGER AS hour, count(*) AS n, avg(error) AS bias,
       avg(abs(error)) AS mae, sqrt(avg(error ** 2)) AS rmse
FROM pairs
GROUP BY ALL
