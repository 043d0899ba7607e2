-- uses: limit_steps
SELECT gtp, datetime_msc AS dt, raw_value, ceiling AS cap, masked IS NULL AS was_gap, value
FROM limit_steps
