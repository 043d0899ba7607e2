-- uses: limit_steps
SELECT gtp, datetime_msc, recent_max, def_power, ceiling AS cap FROM limit_steps
