-- uses: ranked_weather
WITH by_lead AS (
    SELECT *, (datetime_msc::DATE - loadtime::DATE)::INTEGER AS lead_days
    FROM ranked_weather
    QUALIFY age = min(age) OVER (PARTITION BY gtp, datetime_msc, loadtime::DATE)
)
SELECT gtp, early.lead_days, count(*) AS n_pairs,
       avg(abs(early.temp - late.temp)) AS temp_change,
       avg(abs(early.cloudcover - late.cloudcover)) AS cloudcover_change,
       avg(abs(early.solarradiation - late.solarradiation)) AS solarradiation_change
FROM by_lead AS early
JOIN by_lead AS late USING (gtp, datetime_msc)
WHERE early.lead_days >= 2 AND late.lead_days = 1
GROUP BY ALL
