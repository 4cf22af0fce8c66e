SELECT 1 AS run_no, count(*) AS index_count FROM rate_ticks
WHERE tick_ts < TIMESTAMPTZ '2025-04-01 00:00:00+00'
UNION ALL
SELECT 2, count(*) FROM rate_ticks
