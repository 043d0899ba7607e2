-- Each registered code once, with the greatest capacity listed for it.
SELECT gtp, 1000 * max(def_power) AS capacity_kw, regexp_matches(gtp, 'GVIE|GKZ0|GROZ') AS in_family
FROM stations
GROUP BY gtp
