WITH runs AS (
    SELECT run_no, count(arrived_ts) AS index_count, max(arrived_ts) AS mark_ts
    FROM (VALUES (1, TIMESTAMPTZ '2025-03-01 00:00:00+00'), (2, TIMESTAMPTZ '2025-05-01 00:00:00+00'),
                 (3, 'infinity'), (4, 'infinity')) AS schedule(run_no, now)
    LEFT JOIN doc_changes ON arrived_ts < now
    GROUP BY run_no
)
SELECT run_no, index_count - lag(index_count, 1, 0) OVER (ORDER BY run_no) AS records, index_count, mark_ts
FROM runs
