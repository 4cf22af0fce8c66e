SELECT tenant_id, strftime(make_timestamp(epoch_us(timestamp_datum)), '%Y-%m') AS doc_month,
       count(*) AS n_docs, count(DISTINCT doc_id) AS n_ids, count(*) FILTER (boolean_datum) AS n_true,
       sum(integer_datum)::BIGINT AS integer_sum, max(decimal_datum) AS decimal_max,
       floor(epoch_us(max(timestamp_datum)) * 0.001)::BIGINT AS last_ts
FROM index_rows
GROUP BY tenant_id, doc_month
