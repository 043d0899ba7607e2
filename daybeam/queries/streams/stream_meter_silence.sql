SELECT id_pp, dt AS last_dt, val AS last_val,
       (epoch_us(TIMESTAMP '2024-03-30 10:00:00') - epoch_us(dt)) // 60000000 AS silent_minutes,
       silent_minutes > 120 AS is_silent
FROM point_mains
WHERE val IS NOT NULL AND dt <= TIMESTAMP '2024-03-30 10:00:00'
QUALIFY row_number() OVER (PARTITION BY id_pp ORDER BY dt DESC, val DESC) = 1
