-- uses: limit_steps
SELECT gtp, datetime_msc, clamped, floored FROM limit_steps
