-- uses: newest_weather
SELECT newest_weather.*, n_loads
FROM newest_weather
JOIN (
    SELECT gtp, datetime_msc, count(DISTINCT loadtime) AS n_loads
    FROM weather_history
    WHERE loadtime >= TIMESTAMP '2023-03-31'
    GROUP BY ALL
) USING (gtp, datetime_msc)
