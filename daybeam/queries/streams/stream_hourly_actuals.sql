-- uses: counted_readings
SELECT gtp, date_trunc('hour', dt) AS hour_start, min(dt) AS dt,
       round_even(sum(val) / 100, 0) * 100 + 0.0 AS fact, count(*) AS n_readings
FROM counted_readings
GROUP BY gtp, hour_start
