WITH hours AS (
    SELECT gtp, id_foreca, dt::DATE AS market_date,
           min(load_time) FILTER (value IS NOT NULL) AS first_value_at
    FROM published_forecasts
    GROUP BY gtp, id_foreca, dt
), due AS (
    SELECT gtp, id_foreca,
           unnest(generate_series(min(market_date), greatest(max(market_date), DATE '2024-03-30'),
                                  INTERVAL 1 DAY))::DATE AS market_date
    FROM hours
    GROUP BY gtp, id_foreca
), station_days AS (
    SELECT id_foreca, market_date, count(hours.gtp) AS written,
           count(*) FILTER (first_value_at < market_date) AS in_time,
           count(*) FILTER (first_value_at >= market_date) AS late
    FROM due LEFT JOIN hours USING (gtp, id_foreca, market_date)
    GROUP BY id_foreca, market_date, gtp
)
SELECT id_foreca, market_date, count(*) AS n_stations,
       count(*) FILTER (in_time >= 24) AS n_complete, count(*) FILTER (written = 0) AS n_skipped,
       sum(in_time)::BIGINT AS n_in_time, sum(late)::BIGINT AS n_late,
       sum(written - in_time - late)::BIGINT AS n_empty,
       sum(greatest(24 - written, 0))::BIGINT AS n_absent
FROM station_days
GROUP BY id_foreca, market_date
