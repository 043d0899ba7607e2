-- uses: model_features
WITH feature_values AS (
    SELECT dataset, gtp, daylight, measure, value
    FROM (SELECT *, solarradiation > 0 AS daylight FROM model_features) UNPIVOT (
        value FOR measure IN (
            temp, dew, humidity, precip, precipprob, snow, snowdepth, windgust, windspeed, pressure,
            cloudcover, visibility, solarradiation, solarenergy, uvindex
        )
    )
), seen AS (
    SELECT gtp, measure, count(*) AS n, min(value) AS train_min, max(value) AS train_max
    FROM feature_values WHERE dataset = 'train' GROUP BY ALL
)
SELECT gtp, measure, coalesce(n, 0) AS n_train, train_min, train_max,
       count(*) FILTER (daylight) AS n_checked,
       CASE WHEN n > 0
            THEN count(*) FILTER (daylight AND (value < train_min OR value > train_max)) END AS n_outside
FROM feature_values
LEFT JOIN seen USING (gtp, measure)
WHERE dataset = 'score'
GROUP BY gtp, measure, n, train_min, train_max
