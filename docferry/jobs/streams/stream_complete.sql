SELECT tenant_id, count(*) AS n_rows, count(*) FILTER (op_type = 'delete') AS n_deletes,
       floor(epoch_us(max(event_ts)) * 0.001)::BIGINT AS last_event_ts
FROM doc_changes
GROUP BY tenant_id
