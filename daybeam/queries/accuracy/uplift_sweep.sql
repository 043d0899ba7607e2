-- uses: day_ahead_errors
WITH tried AS (
    SELECT left(gtp, 4) AS family, uplift_percent, value * (100 + uplift_percent) / 106 - fact AS miss
    FROM (SELECT *, unnest(range(-10, 21))::INTEGER AS uplift_percent FROM day_ahead_errors)
    WHERE id_foreca = '18'
)
SELECT family, uplift_percent, count(*) AS n_hours,
       coalesce(sum(miss) FILTER (miss > 0), 0) AS over_kwh,
       coalesce(-sum(miss) FILTER (miss < 0), 0) AS under_kwh, avg(abs(miss)) AS mae
FROM tried
GROUP BY ALL
