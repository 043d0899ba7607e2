-- uses: exclude_stations
SELECT *, left(right(rtrim(point_name, ' '), 9), 8) AS gtp FROM exclude_stations
