-- uses: newest_weather, station_capacities
SELECT newest_weather.*, hour(datetime_msc)::INTEGER AS hour, month(datetime_msc)::INTEGER AS month,
       CASE WHEN in_family THEN capacity_kw END AS def_power
FROM newest_weather
LEFT JOIN station_capacities USING (gtp)
