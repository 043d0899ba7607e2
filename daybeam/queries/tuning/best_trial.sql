WITH ranked AS (
    SELECT *,
           train_score IS NOT NULL AND 1 = row_number() OVER (
               PARTITION BY study_id ORDER BY train_score DESC NULLS LAST, trial_id
           ) AS is_best,
           score IS NOT NULL AND 1 = row_number() OVER (
               PARTITION BY study_id ORDER BY score DESC NULLS LAST, trial_id
           ) AS is_best_on_validation,
           coalesce(array_to_string(list_sort([p.name || '=' || p.value FOR p IN params]), ';'), '')
               AS settings
    FROM tuning_trials
)
SELECT study_id, count(*) AS n_trials, count(train_score) AS n_scored,
       max(trial_id) FILTER (is_best) AS best_trial_id,
       max(train_score) FILTER (is_best) AS train_score,
       max(score) FILTER (is_best) AS score,
       max(settings) FILTER (is_best) AS best_params,
       max(trial_id) FILTER (is_best_on_validation) AS validation_trial_id
FROM ranked
GROUP BY study_id
