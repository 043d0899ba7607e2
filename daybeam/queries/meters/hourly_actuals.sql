-- uses: counted_readings
SELECT gtp, min(dt) AS dt, round_even(sum(val) / 100, 0) * 100 + 0.0 AS fact
FROM counted_readings
GROUP BY gtp, date_trunc('hour', dt)
