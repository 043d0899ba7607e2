-- uses: day_ahead_errors
SELECT gtp, id_foreca, dt::DATE AS market_date, count(*) AS n_hours, sum(value) AS forecast_kwh,
       sum(fact) AS actual_kwh, sum(abs(error)) AS abs_error_kwh
FROM day_ahead_errors
GROUP BY ALL
