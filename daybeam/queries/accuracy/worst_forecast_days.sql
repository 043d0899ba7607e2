-- uses: daily_errors, newest_weather
WITH skies AS (
    SELECT gtp, datetime_msc::DATE AS market_date, avg(cloudcover) AS mean_cloudcover,
           max(snowdepth) AS max_snowdepth
    FROM newest_weather GROUP BY ALL
)
SELECT gtp,
       (row_number() OVER (PARTITION BY gtp ORDER BY abs_error_kwh DESC, market_date))::INTEGER AS day_rank,
       market_date, n_hours, abs_error_kwh, forecast_kwh, actual_kwh, mean_cloudcover, max_snowdepth
FROM daily_errors
LEFT JOIN skies USING (gtp, market_date)
WHERE id_foreca = '18'
QUALIFY day_rank <= 5
