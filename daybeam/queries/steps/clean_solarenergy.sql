-- uses: response_hours
SELECT coalesce(sent, 0) AS solarenergy, sent IS NULL AS was_missing, count(*) AS n_hours
FROM (SELECT try_cast(entry ->> '$.solarenergy' AS DOUBLE) AS sent FROM response_hours)
GROUP BY ALL
