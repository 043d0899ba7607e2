-- uses: hourly_rollup
SELECT gtp, dt, total, round_even(total / 100, 0) * 100 + 0.0 AS fact FROM hourly_rollup
