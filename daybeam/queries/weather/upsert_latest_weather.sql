-- uses: newest_weather, ingest_weather
WITH incoming AS (
    SELECT * FROM ingest_weather AS fresh
    WHERE loadtime >= TIMESTAMP '2023-03-31'
    QUALIFY row_number() OVER (PARTITION BY gtp, datetime_msc ORDER BY loadtime DESC, fresh DESC) = 1
), candidates AS (
    SELECT *, true AS is_stored FROM newest_weather
    UNION ALL
    SELECT *, false FROM incoming
)
SELECT * EXCLUDE (is_stored),
       CASE WHEN is_stored THEN 'kept'
            WHEN count(*) OVER (PARTITION BY gtp, datetime_msc) = 2 THEN 'updated'
            ELSE 'inserted' END AS action
FROM candidates
QUALIFY row_number() OVER (PARTITION BY gtp, datetime_msc ORDER BY loadtime DESC, is_stored DESC) = 1
