SELECT 'batch' AS job_mode, 12 AS n_columns, count(*) AS n_rows, count(*) AS records, false AS is_stream
FROM index_rows
UNION ALL
SELECT 'streaming', 0, 0, 0, false
