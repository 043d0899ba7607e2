SELECT DISTINCT loadtime::DATE AS run_date,
       run_date - INTERVAL 365 DAY AS history_start, run_date - INTERVAL 29 DAY AS cap_start,
       run_date + INTERVAL 1 DAY AS horizon_start, run_date + INTERVAL 3 DAY AS horizon_end
FROM weather_history
