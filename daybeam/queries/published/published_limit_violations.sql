-- uses: station_capacities
SELECT gtp, id_foreca, capacity_kw, count(*) AS n_rows, count(*) FILTER (value IS NULL) AS n_null,
       count(*) FILTER (value < 0) AS n_negative,
       count(*) FILTER (value - capacity_kw > 0.001) AS n_above, max(value) AS max_value
FROM published_forecasts
LEFT JOIN station_capacities USING (gtp)
GROUP BY ALL
