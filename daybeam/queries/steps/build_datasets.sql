-- uses: build_training_set, build_scoring_set
SELECT dataset, gtp, count(*) AS n_rows, min(datetime_msc) AS first_dt, max(datetime_msc) AS last_dt
FROM (
    SELECT 'train' AS dataset, gtp, datetime_msc FROM build_training_set
    UNION ALL
    SELECT 'score', gtp, datetime_msc FROM build_scoring_set
)
GROUP BY dataset, gtp
