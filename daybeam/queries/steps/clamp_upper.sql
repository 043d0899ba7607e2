-- uses: limit_steps
SELECT gtp, datetime_msc, uplifted, ceiling AS cap, def_power, clamped FROM limit_steps
