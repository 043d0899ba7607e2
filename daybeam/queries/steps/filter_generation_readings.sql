SELECT id_pp, id_point, point_name
FROM point_params
JOIN meter_points USING (id_point)
WHERE id_param = 153 AND point_name LIKE 'Генерация%{G%'
