-- uses: newest_weather
SELECT * FROM newest_weather WHERE datetime_msc <= TIMESTAMP '2024-03-30 10:00:00'
