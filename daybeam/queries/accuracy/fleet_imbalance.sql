-- uses: day_ahead_errors
WITH hourly AS (
    SELECT id_foreca, dt::DATE AS market_date, hour(dt) AS hour, sum(error) AS net
    FROM day_ahead_errors GROUP BY ALL
), netted AS (
    SELECT id_foreca, market_date, sum(greatest(net, 0)) AS shortfall_kwh,
           sum(greatest(-net, 0)) AS surplus_kwh
    FROM hourly GROUP BY ALL
), gross AS (
    SELECT id_foreca, dt::DATE AS market_date, count(DISTINCT gtp) AS n_stations,
           sum(value) AS forecast_kwh, sum(fact) AS actual_kwh, sum(abs(error)) AS gross_error_kwh
    FROM day_ahead_errors GROUP BY ALL
)
SELECT * FROM gross JOIN netted USING (id_foreca, market_date)
