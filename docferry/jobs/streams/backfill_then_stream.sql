SELECT run_id,
       CASE WHEN tick_ts < TIMESTAMPTZ '2025-05-01 00:00:00+00' THEN 'batch' ELSE 'stream' END AS loaded_by,
       count(*) AS n_docs, min(tick_value) AS first_value, max(tick_value) AS last_value
FROM rate_ticks
GROUP BY run_id, loaded_by
