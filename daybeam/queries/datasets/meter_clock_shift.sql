-- uses: build_training_set
WITH peaks AS (
    SELECT gtp, date_trunc('month', datetime_msc)::DATE AS month_start, count(*) AS n_hours,
           atan2(sum(fact * sin(hour * pi() / 12)) FILTER (fact > 0),
                 sum(fact * cos(hour * pi() / 12)) FILTER (fact > 0))
           - atan2(sum(solarradiation * sin(hour * pi() / 12)) FILTER (solarradiation > 0),
                   sum(solarradiation * cos(hour * pi() / 12)) FILTER (solarradiation > 0)) AS turn
    FROM build_training_set
    WHERE solarradiation IS NOT NULL
    GROUP BY gtp, month_start
)
SELECT gtp, month_start, n_hours, atan2(sin(turn), cos(turn)) * 720 / pi() AS shift_minutes
FROM peaks
