-- uses: limit_steps
SELECT gtp, datetime_msc, raw_value, uplifted FROM limit_steps
