-- uses: history_cutoff, hourly_actuals
SELECT weather.gtp, datetime_msc, fact
FROM history_cutoff AS weather
LEFT JOIN hourly_actuals AS actual ON actual.gtp = weather.gtp AND dt = datetime_msc
