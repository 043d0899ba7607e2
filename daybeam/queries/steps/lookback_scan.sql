SELECT * FROM weather_history WHERE loadtime >= TIMESTAMP '2023-03-31'
