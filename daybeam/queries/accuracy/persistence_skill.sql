-- uses: day_ahead_errors, hourly_actuals
SELECT today.gtp, id_foreca, count(*) AS n_hours, sqrt(avg(error ** 2)) AS model_rmse,
       sqrt(avg((earlier.fact - today.fact) ** 2)) AS baseline_rmse,
       1 - model_rmse / nullif(baseline_rmse, 0) AS skill
FROM day_ahead_errors AS today
JOIN hourly_actuals AS earlier ON earlier.gtp = today.gtp AND earlier.dt = today.dt - INTERVAL 48 HOUR
WHERE earlier.fact IS NOT NULL
GROUP BY today.gtp, id_foreca
