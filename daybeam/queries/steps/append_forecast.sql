-- uses: build_scoring_set
SELECT 'forecast' AS target, 'run-20240330T100000' AS batch, count(*) AS n_rows,
       count(*) // 72 AS n_stations_estimated, count(DISTINCT gtp) AS n_stations
FROM build_scoring_set
