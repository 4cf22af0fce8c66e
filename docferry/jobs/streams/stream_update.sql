SELECT doc_id, count(*) AS n_rows, max(doc_version) AS max_version,
       sum(integer_datum)::BIGINT AS integer_sum,
       floor(epoch_us(max(arrived_ts)) * 0.001)::BIGINT AS last_arrived_ts
FROM doc_changes
GROUP BY doc_id
