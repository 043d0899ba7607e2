-- uses: hourly_actuals, newest_weather
WITH metered AS (
    SELECT gtp, date_trunc('hour', dt) AS hour_start, fact FROM hourly_actuals
), sun AS (
    SELECT gtp, date_trunc('hour', datetime_msc) AS hour_start, max(solarradiation) AS sunlight
    FROM newest_weather GROUP BY ALL
), clock_hours AS (
    SELECT gtp, unnest(generate_series(min(hour_start), TIMESTAMP '2024-03-30 09:00',
                                       INTERVAL 1 HOUR)) AS hour_start
    FROM metered GROUP BY gtp
), gains AS (
    SELECT *, sum(fact) FILTER (sunlight > 0) OVER basis
              / sum(sunlight) FILTER (sunlight > 0 AND fact IS NOT NULL) OVER basis AS gain
    FROM clock_hours LEFT JOIN metered USING (gtp, hour_start) LEFT JOIN sun USING (gtp, hour_start)
    WINDOW basis AS (PARTITION BY gtp ORDER BY hour_start
                     ROWS BETWEEN 696 PRECEDING AND 1 PRECEDING)
), energies AS (
    SELECT *, CASE WHEN fact IS NOT NULL THEN fact
                   WHEN sunlight <= 0 THEN 0
                   WHEN sunlight * gain IS NOT NULL THEN greatest(sunlight * gain, 0)
              END AS energy_kwh
    FROM gains
)
SELECT gtp, hour_start,
       CASE WHEN fact IS NOT NULL THEN 'metered' WHEN energy_kwh IS NOT NULL THEN 'estimated'
            ELSE 'unknown' END AS origin,
       energy_kwh
FROM energies
