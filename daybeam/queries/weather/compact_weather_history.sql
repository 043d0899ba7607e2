-- uses: ranked_weather
WITH marked AS (
    SELECT *, loadtime >= TIMESTAMP '2023-03-31'
              AND age = min(age) OVER (PARTITION BY gtp, datetime_msc, loadtime::DATE) AS stays
    FROM ranked_weather
)
SELECT loadtime::DATE AS load_date, count(*) AS rows_before, count(*) FILTER (stays) AS rows_after,
       count(DISTINCT gtp) FILTER (stays) AS n_stations,
       sum(solarradiation) FILTER (stays) AS radiation_sum
FROM marked
GROUP BY ALL
