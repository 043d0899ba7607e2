-- uses: build_training_set
WITH caps AS (
    SELECT gtp, hour, max(fact) AS cap, arg_max(datetime_msc, (fact, datetime_msc)) AS set_at,
           list(fact ORDER BY fact DESC)[2] AS runner_up, def_power
    FROM build_training_set
    WHERE datetime_msc >= TIMESTAMP '2024-03-01'
    GROUP BY gtp, hour, def_power
)
SELECT *, CASE WHEN cap > def_power AND runner_up <= def_power AND def_power > 0
               THEN 'above_capacity' WHEN cap > 1.5 * runner_up THEN 'lone_spike' END AS reason
FROM caps
QUALIFY cap > 0 AND reason IS NOT NULL
    AND cap - runner_up >= greatest(300, 0.1 * max(runner_up) OVER (PARTITION BY gtp))
