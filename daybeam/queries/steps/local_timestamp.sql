-- uses: flatten_hours
SELECT day, time, count(*) AS n_hours,
       try_strptime(day || ' ' || time, '%Y-%m-%d %H:%M:%S') AS datetime
FROM flatten_hours
GROUP BY day, time
