-- uses: build_training_set, build_scoring_set
SELECT gtp, hour, max(fact) AS cap, count(*) AS n_hours
FROM build_training_set
WHERE datetime_msc >= TIMESTAMP '2024-03-01' AND gtp IN (SELECT gtp FROM build_scoring_set)
GROUP BY ALL
