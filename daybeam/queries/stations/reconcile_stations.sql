-- uses: hourly_actuals
SELECT gtp, coalesce(listed, 0) AS registry_rows, last_weather_load, last_actual, last_published,
       listed IS NOT NULL AND last_weather_load IS NOT NULL
           AND last_actual IS NOT NULL AND last_published IS NOT NULL AS in_all
FROM (SELECT gtp, count(*) AS listed FROM stations GROUP BY gtp)
FULL JOIN (SELECT gtp, max(loadtime) AS last_weather_load FROM weather_history GROUP BY gtp) USING (gtp)
FULL JOIN (SELECT gtp, max(dt) AS last_actual FROM hourly_actuals GROUP BY gtp) USING (gtp)
FULL JOIN (SELECT gtp, max(load_time) AS last_published FROM published_forecasts GROUP BY gtp) USING (gtp)
