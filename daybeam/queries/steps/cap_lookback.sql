-- uses: build_training_set
SELECT gtp, datetime_msc, hour, fact
FROM build_training_set
WHERE datetime_msc >= TIMESTAMP '2024-03-01'
