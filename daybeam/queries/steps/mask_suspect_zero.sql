-- uses: limit_steps
SELECT gtp, datetime_msc, floored, ceiling AS cap, masked FROM limit_steps
