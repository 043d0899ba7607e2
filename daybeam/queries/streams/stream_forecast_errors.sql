-- uses: daily_errors
SELECT * FROM daily_errors
