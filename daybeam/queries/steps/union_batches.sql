-- uses: ingest_weather
SELECT * FROM weather_history UNION ALL BY NAME SELECT * FROM ingest_weather
