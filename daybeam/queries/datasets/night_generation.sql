-- uses: newest_weather, hourly_actuals
WITH pairs AS (
    SELECT weather.gtp, datetime::DATE AS local_date, fact,
           epoch(datetime::TIME) + 3600 <= epoch(try_cast(sunrise AS TIME))
               OR datetime::TIME >= try_cast(sunset AS TIME) AS dark
    FROM newest_weather AS weather
    JOIN hourly_actuals AS actual ON actual.gtp = weather.gtp AND dt = datetime_msc
    WHERE fact > 0
      AND regexp_full_match(sunrise, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      AND regexp_full_match(sunset, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
)
SELECT gtp, local_date, count(*) FILTER (dark) AS dark_hours, sum(fact) FILTER (dark) AS dark_kwh,
       sum(fact) AS day_kwh
FROM pairs
GROUP BY gtp, local_date
HAVING dark_hours > 0
