SELECT doc_id, tenant_id, integer_datum FROM source_rows
UNION ALL BY NAME
SELECT doc_id, op_type, floor(epoch_us(event_ts) * 0.001)::BIGINT AS event_ts FROM doc_changes
