-- uses: hourly_actuals
SELECT row_number() OVER (ORDER BY gtp, dt) AS row_position,
       row_number() OVER (PARTITION BY gtp ORDER BY dt) AS station_position,
       gtp, dt, fact
FROM hourly_actuals
