-- uses: build_training_set
WITH producing AS (
    SELECT gtp, date_trunc('month', datetime_msc)::DATE AS month_start, fact, solarradiation
    FROM build_training_set
    WHERE fact > 0 AND solarradiation > 0
), years AS (
    SELECT gtp, sum(fact) / sum(solarradiation) AS usual FROM producing GROUP BY gtp
), months AS (
    SELECT gtp, month_start, count(*) AS n_hours, sum(fact) / sum(solarradiation) AS gain
    FROM producing
    GROUP BY gtp, month_start
)
SELECT months.*, gain / usual AS relative_gain,
       gain / usual / avg(gain / usual) OVER (PARTITION BY month_start) AS fleet_index
FROM months
JOIN years USING (gtp)
