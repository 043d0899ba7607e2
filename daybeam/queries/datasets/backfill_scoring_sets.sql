-- uses: ranked_weather, station_capacities
WITH runs AS (
    SELECT unnest(generate_series(DATE '2023-03-31', DATE '2024-03-30', INTERVAL 1 DAY))::DATE AS run_date
)
SELECT run_date, gtp, datetime_msc, loadtime, temp, dew, humidity, precip, precipprob, snow,
       snowdepth, windgust, windspeed, pressure, cloudcover, visibility, solarradiation,
       solarenergy, uvindex, hour(datetime_msc)::INTEGER AS hour, month(datetime_msc)::INTEGER AS month,
       CASE WHEN in_family THEN capacity_kw END AS def_power
FROM runs
JOIN ranked_weather
  ON datetime_msc BETWEEN run_date + INTERVAL 1 DAY AND run_date + INTERVAL 3 DAY
 AND loadtime BETWEEN run_date - INTERVAL 365 DAY AND run_date + INTERVAL 10 HOUR
LEFT JOIN station_capacities USING (gtp)
QUALIFY age = min(age) OVER (PARTITION BY run_date, gtp, datetime_msc)
