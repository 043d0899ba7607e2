-- One row per history row and measure.
SELECT datetime_msc, loadtime, measure, value
FROM weather_history UNPIVOT INCLUDE NULLS (
    value FOR measure IN (
        temp, dew, humidity, precip, precipprob, snow, snowdepth, windgust, windspeed, pressure,
        cloudcover, visibility, solarradiation, solarenergy, uvindex, severerisk
    )
)
