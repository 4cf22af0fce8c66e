SELECT run_id, count(*) AS n_docs, 1 AS n_loads FROM rate_ticks GROUP BY run_id
