-- uses: newest_weather
SELECT * FROM newest_weather
WHERE datetime_msc BETWEEN TIMESTAMP '2024-03-31' AND TIMESTAMP '2024-04-02'
