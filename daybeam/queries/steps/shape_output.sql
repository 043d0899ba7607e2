-- uses: limit_forecast
SELECT gtp, dt, '18' AS id_foreca, TIMESTAMP '2024-03-30 10:00:00' AS load_time, value
FROM limit_forecast
