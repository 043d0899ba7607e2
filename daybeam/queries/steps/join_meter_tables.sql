-- uses: counted_readings
SELECT gtp, min(dt) AS first_dt, count(*) AS n_readings, sum(val) AS total
FROM counted_readings
GROUP BY gtp
