-- uses: build_training_set
WITH runs AS (
    SELECT unnest(generate_series(DATE '2023-04-29', DATE '2024-03-30', INTERVAL 1 DAY))::DATE AS run_date
)
SELECT run_date, gtp, hour, max(fact) AS cap, count(*) AS n_hours
FROM runs
JOIN build_training_set
  ON datetime_msc BETWEEN run_date - INTERVAL 29 DAY AND run_date + INTERVAL 10 HOUR
GROUP BY ALL
