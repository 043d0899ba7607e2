-- uses: build_training_set
SELECT gtp, measure, count(value) AS n,
       CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT fact) FILTER (value IS NOT NULL) > 1
            THEN corr(fact, value) END AS correlation,
       CASE WHEN correlation IS NOT NULL THEN regr_slope(fact, value) END AS slope
FROM build_training_set UNPIVOT INCLUDE NULLS (
    value FOR measure IN (
        temp, dew, humidity, precip, precipprob, snow, snowdepth, windgust, windspeed, pressure,
        cloudcover, visibility, solarradiation, solarenergy, uvindex
    )
)
WHERE fact <> 0
GROUP BY gtp, measure
