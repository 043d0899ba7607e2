-- uses: hourly_actuals
SELECT gtp, dt, id_foreca, load_time, value, fact, value - fact AS error
FROM published_forecasts
JOIN hourly_actuals USING (gtp, dt)
WHERE value IS NOT NULL AND fact IS NOT NULL AND load_time < date_trunc('day', dt)
QUALIFY row_number() OVER (PARTITION BY gtp, dt, id_foreca ORDER BY load_time DESC, value DESC) = 1
