-- uses: hourly_actuals, station_capacities
WITH metered AS (
    SELECT date_trunc('month', dt)::DATE AS month_start, left(gtp, 4) AS prefix, gtp AS code,
           fact, capacity_kw
    FROM hourly_actuals
    LEFT JOIN station_capacities USING (gtp)
    WHERE fact IS NOT NULL
)
SELECT CASE grouping(prefix, code) WHEN 0 THEN 'station' WHEN 1 THEN 'family' ELSE 'fleet' END AS level,
       month_start, coalesce(prefix, 'ALL') AS family, coalesce(code, 'ALL') AS gtp,
       count(*) AS n_hours, sum(fact) AS energy_kwh,
       sum(fact) FILTER (capacity_kw > 0) / sum(capacity_kw) FILTER (capacity_kw > 0) AS capacity_factor
FROM metered
GROUP BY month_start, ROLLUP (prefix, code)
