-- uses: described_hours, hourly_actuals
SELECT weather.* EXCLUDE (datetime, loadtime, sunrise, sunset), fact
FROM described_hours AS weather
JOIN hourly_actuals AS actual ON actual.gtp = weather.gtp AND actual.dt = weather.datetime_msc
WHERE datetime_msc <= TIMESTAMP '2024-03-30 10:00:00' AND fact IS NOT NULL
