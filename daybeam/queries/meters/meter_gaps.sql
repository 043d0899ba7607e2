WITH neighbours AS (
    SELECT id_pp, lag(dt) OVER (PARTITION BY id_pp ORDER BY dt) AS gap_start, dt AS gap_end
    FROM (SELECT DISTINCT id_pp, dt FROM point_mains WHERE val IS NOT NULL)
)
SELECT id_pp, gap_start, gap_end,
       (ceil(epoch(gap_end) / 1800) - floor(epoch(gap_start) / 1800) - 1)::BIGINT AS missing_slots
FROM neighbours
WHERE gap_end > gap_start + INTERVAL 30 MINUTE
