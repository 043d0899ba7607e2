-- uses: limit_steps
SELECT gtp, datetime_msc, filled, ceiling AS cap, value FROM limit_steps
