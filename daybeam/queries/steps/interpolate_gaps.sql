-- uses: limit_steps
SELECT gtp, datetime_msc, masked, filled FROM limit_steps
