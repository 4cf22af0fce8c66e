SELECT load_case, tenant_id, count(*) AS n_docs, sum(integer_datum)::BIGINT AS integer_sum,
       max(floor(epoch_us(timestamp_datum) * 0.001)::BIGINT) AS last_ts, num_partitions,
       CASE WHEN load_case <> 'stream' THEN (SELECT count(*) FROM source_rows) END AS records
FROM source_rows,
     (VALUES ('plain', 7), ('keyed', 7), ('keyed_n', 5), ('stream', NULL)) AS cases(load_case, num_partitions)
GROUP BY load_case, tenant_id, num_partitions
