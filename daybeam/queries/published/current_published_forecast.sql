WITH runs AS (
    SELECT gtp, dt, id_foreca, load_time, max(value) AS value FROM published_forecasts GROUP BY ALL
)
SELECT *, lag(value) OVER (same_hour ORDER BY load_time) AS previous_value,
       count(*) OVER same_hour AS n_runs
FROM runs
WINDOW same_hour AS (PARTITION BY gtp, dt, id_foreca)
QUALIFY load_time = max(load_time) OVER same_hour
