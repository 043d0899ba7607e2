-- uses: counted_readings
SELECT gtp, min(dt) AS dt, count(*) AS n_readings, sum(val) AS total
FROM counted_readings
GROUP BY gtp, date_trunc('hour', dt)
