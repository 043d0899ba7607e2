-- The readings that count as output, each with its station.
SELECT left(right(rtrim(point_name, ' '), 9), 8) AS gtp, dt, val
FROM point_mains
JOIN point_params USING (id_pp)
JOIN meter_points USING (id_point)
WHERE dt >= TIMESTAMP '2023-03-31'
  AND id_param = 153
  AND point_name LIKE 'Генерация%{G%'
  AND NOT regexp_matches(point_name, 'GVIE(0001|0007|0012|0167|0416|0987|0988|0989|0991|0994|1372)')
