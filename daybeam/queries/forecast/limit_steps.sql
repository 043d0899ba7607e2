-- uses: build_scoring_set, hourly_caps
WITH raw AS (
    SELECT gtp, dt AS datetime_msc, value
    FROM published_forecasts
    WHERE id_foreca = '23'
    QUALIFY row_number() OVER (PARTITION BY gtp, dt ORDER BY load_time DESC, value DESC NULLS LAST) = 1
), bounded AS (
    SELECT gtp, datetime_msc, hour, def_power, hourly_caps.cap AS recent_max,
           row_number() OVER (PARTITION BY gtp ORDER BY datetime_msc) AS place,
           coalesce(raw.value, 0) AS raw_value,
           coalesce(recent_max, def_power, 0) AS ceiling,
           raw_value * 1.06 AS uplifted,
           least(uplifted, ceiling, coalesce(def_power, 0)) AS clamped,
           greatest(clamped, 0) AS floored,
           CASE WHEN floored <> 0 OR ceiling <= 0 THEN floored END AS masked
    FROM build_scoring_set
    LEFT JOIN raw USING (gtp, datetime_msc)
    LEFT JOIN hourly_caps USING (gtp, hour)
), known AS (
    SELECT gtp, place, masked FROM bounded WHERE masked IS NOT NULL
)
SELECT here.*,
       coalesce(
           here.masked,
           early.masked
               + (late.masked - early.masked) * (here.place - early.place) / (late.place - early.place),
           early.masked
       ) AS filled,
       least(coalesce(filled, here.ceiling), here.ceiling) AS value
FROM bounded AS here
ASOF LEFT JOIN known AS early ON early.gtp = here.gtp AND here.place > early.place
ASOF LEFT JOIN known AS late ON late.gtp = here.gtp AND here.place < late.place
