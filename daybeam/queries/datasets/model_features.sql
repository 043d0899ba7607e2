-- uses: build_training_set, build_scoring_set
WITH both_sets AS (
    SELECT 'train' AS dataset, * FROM build_training_set WHERE fact <> 0
    UNION ALL BY NAME
    SELECT 'score' AS dataset, * FROM build_scoring_set
), encoded AS (
    SELECT *, replace(replace(replace(replace(gtp, 'GVIE', '1'), 'GKZV', '4'), 'GKZ', '2'), 'GROZ', '3')
              AS digits
    FROM both_sets
)
SELECT dataset, gtp, datetime_msc,
       CASE WHEN regexp_full_match(digits, '[0-9]{1,9}') THEN digits::INTEGER ELSE 0 END AS station_number,
       coalesce(COLUMNS([
           'temp', 'dew', 'humidity', 'precip', 'precipprob', 'snow', 'snowdepth', 'windgust',
           'windspeed', 'pressure', 'cloudcover', 'visibility', 'solarradiation', 'solarenergy',
           'uvindex', 'hour', 'month', 'def_power'
       ]), 0),
       fact
FROM encoded
