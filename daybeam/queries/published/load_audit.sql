SELECT target, load_date, count(*) AS n_rows, count(*) // 72 AS n_stations_estimated,
       count(DISTINCT gtp) AS n_stations
FROM (
    SELECT 'weather' AS target, loadtime::DATE AS load_date, gtp FROM weather_history
    UNION ALL
    SELECT 'forecast', load_time::DATE, gtp FROM published_forecasts WHERE id_foreca = '18'
)
GROUP BY target, load_date
