SELECT change_id, doc_id, tenant_id, op_type, doc_version,
       floor(epoch_us(event_ts) * 0.001)::BIGINT AS event_ts,
       floor(epoch_us(arrived_ts) * 0.001)::BIGINT AS arrived_ts,
       boolean_datum, decimal_datum, integer_datum, string_datum
FROM doc_changes
