-- uses: limit_steps
SELECT gtp, datetime_msc, hour, recent_max AS cap FROM limit_steps
