WITH observations AS (
    SELECT study_id, entry.name AS param, entry.value AS text, train_score,
           CASE WHEN regexp_full_match(entry.value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(entry.value AS DOUBLE) END AS number
    FROM (SELECT study_id, train_score, unnest(params) AS entry FROM tuning_trials)
    WHERE train_score IS NOT NULL AND entry.name IS NOT NULL AND entry.value IS NOT NULL
), binned AS (
    SELECT *,
           CASE WHEN number IS NULL THEN 'text ' || text
                ELSE 'quartile ' || (
                    4 * (rank() OVER (parameter ORDER BY number NULLS LAST) - 1) // count(*) OVER parameter
                ) END AS bin,
           avg(train_score) OVER parameter AS overall_mean
    FROM observations
    WINDOW parameter AS (PARTITION BY study_id, param)
), with_means AS (
    SELECT *, avg(train_score) OVER (PARTITION BY study_id, param, bin) AS bin_mean FROM binned
)
SELECT study_id, param, count(*) AS n, count(DISTINCT bin) AS n_bins,
       CASE WHEN count(DISTINCT train_score) = 1 THEN NULL
            WHEN n_bins = 1 THEN 0
            ELSE sum((bin_mean - overall_mean) ** 2) / sum((train_score - overall_mean) ** 2)
       END AS importance
FROM with_means
GROUP BY study_id, param
