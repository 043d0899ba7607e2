WITH run_hours AS (
    SELECT gtp, id_foreca, load_time, dt, max(value) AS value,
           dense_rank() OVER (ORDER BY gtp, id_foreca, load_time) AS run,
           row_number() OVER (PARTITION BY gtp, id_foreca, load_time ORDER BY dt) AS place
    FROM published_forecasts
    GROUP BY gtp, id_foreca, load_time, dt
), known AS (
    SELECT run, place, value FROM run_hours WHERE value IS NOT NULL
)
SELECT here.gtp, here.id_foreca, here.load_time, here.dt,
       coalesce(
           here.value,
           early.value + (late.value - early.value) * (here.place - early.place) / (late.place - early.place),
           early.value
       ) AS value,
       here.value IS NULL AS was_gap
FROM run_hours AS here
ASOF LEFT JOIN known AS early ON early.run = here.run AND here.place > early.place
ASOF LEFT JOIN known AS late ON late.run = here.run AND here.place < late.place
