-- uses: weather_values
SELECT loadtime::DATE AS load_date, measure, count(*) AS n_rows,
       count(*) FILTER (value IS NULL) AS n_null, count(*) FILTER (value = 0) AS n_zero,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM weather_values
GROUP BY ALL
