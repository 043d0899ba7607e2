WITH usage AS (
    SELECT id_pp,
           count(*) FILTER (dt >= TIMESTAMP '2023-03-31') AS n_readings,
           max(dt) FILTER (dt >= TIMESTAMP '2023-03-31') AS last_dt
    FROM point_mains
    GROUP BY id_pp
)
SELECT id_pp,
       CASE
           WHEN channel.id_point IS NULL THEN 'unknown_channel'
           WHEN point.id_point IS NULL THEN 'unknown_point'
           WHEN point_name IS NULL OR point_name NOT LIKE 'Генерация%{G%' THEN 'not_output'
           WHEN id_param <> 153 THEN 'other_param'
           WHEN regexp_matches(
               point_name, 'GVIE(0001|0007|0012|0167|0416|0987|0988|0989|0991|0994|1372)'
           ) THEN 'excluded'
           ELSE 'used'
       END AS verdict,
       CASE WHEN verdict IN ('other_param', 'excluded', 'used')
            THEN left(right(rtrim(point_name, ' '), 9), 8) END AS gtp,
       coalesce(n_readings, 0) AS n_readings,
       last_dt
FROM point_params AS channel
LEFT JOIN meter_points AS point ON point.id_point = channel.id_point
FULL JOIN usage USING (id_pp)
