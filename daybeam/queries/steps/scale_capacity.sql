SELECT gtp, def_power, 1000 * def_power AS capacity_kw FROM stations
