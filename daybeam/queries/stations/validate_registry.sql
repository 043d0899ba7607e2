WITH entries AS (
    SELECT gtp, replace(lat, ',', '.') AS lat_text, replace(lng, ',', '.') AS lng_text, def_power,
           count(*) AS copies
    FROM stations
    GROUP BY gtp, lat, lng, def_power
)
SELECT gtp,
       CASE WHEN regexp_full_match(lat_text, '-?[0-9]+(\.[0-9]+)?')
            THEN try_cast(lat_text AS DOUBLE) END AS lat,
       CASE WHEN regexp_full_match(lng_text, '-?[0-9]+(\.[0-9]+)?')
            THEN try_cast(lng_text AS DOUBLE) END AS lng,
       def_power * 1000 AS capacity_kw,
       copies,
       regexp_matches(gtp, 'GVIE|GKZ0|GROZ') AS in_family,
       lat IS NULL OR lng IS NULL OR abs(lat) > 90 OR abs(lng) > 180 AS bad_coordinates,
       coalesce(def_power, 0) <= 0 AS bad_capacity,
       count(*) OVER (PARTITION BY gtp) > 1 AS conflicting
FROM entries
