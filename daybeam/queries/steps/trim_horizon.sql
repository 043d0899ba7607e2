-- uses: conform_weather
SELECT * FROM conform_weather WHERE datetime_msc >= loadtime::DATE + 1
