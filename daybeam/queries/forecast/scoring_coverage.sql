-- uses: build_scoring_set, hourly_caps
WITH expected AS (
    SELECT gtp FROM build_scoring_set
    UNION
    SELECT gtp FROM stations WHERE regexp_matches(gtp, 'GVIE|GKZ0|GROZ')
)
SELECT gtp, count(datetime_msc) AS n_rows,
       count(*) FILTER (loadtime < TIMESTAMP '2024-03-30') AS n_stale,
       count(datetime_msc) - count(cap) AS n_uncapped,
       min(datetime_msc) AS first_dt, max(datetime_msc) AS last_dt
FROM expected
LEFT JOIN build_scoring_set USING (gtp)
LEFT JOIN hourly_caps USING (gtp, hour)
GROUP BY gtp
