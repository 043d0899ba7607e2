WITH marked AS (
    SELECT *,
           row_number() OVER (PARTITION BY id_pp, dt ORDER BY val DESC NULLS LAST) = 1 AS is_greatest,
           count(DISTINCT val) OVER (PARTITION BY id_pp, dt) > 1 AS in_conflict
    FROM point_mains
)
SELECT id_pp, dt::DATE AS reading_date, count(*) AS n_rows, count(DISTINCT dt) AS n_times,
       count(*) FILTER (val IS NULL) AS n_null, count(*) FILTER (val < 0) AS n_negative,
       count(*) FILTER (is_greatest AND in_conflict) AS n_conflicts,
       sum(val) AS total_kwh, sum(val) FILTER (is_greatest) AS once_kwh
FROM marked
GROUP BY ALL
