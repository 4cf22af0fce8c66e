WITH neighbours AS (
    SELECT run_id, tick_value, lag(tick_value, 1, -1) OVER (PARTITION BY run_id ORDER BY tick_value) AS previous
    FROM rate_ticks
    WHERE tick_value >= 0
)
SELECT run_id, previous + 1 AS gap_start, tick_value - 1 AS gap_end, gap_end - gap_start + 1 AS n_missing
FROM neighbours
WHERE tick_value - 1 > previous
