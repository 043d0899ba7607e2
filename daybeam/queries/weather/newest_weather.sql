-- uses: ranked_weather
SELECT * EXCLUDE (age) FROM ranked_weather WHERE age = 1 AND loadtime >= TIMESTAMP '2023-03-31'
