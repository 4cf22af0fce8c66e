SELECT change_id, doc_id, tenant_id, op_type, doc_version,
       floor(epoch_us(event_ts) * 0.001)::BIGINT AS event_ts,
       floor(epoch_us(arrived_ts) * 0.001)::BIGINT AS arrived_ts,
       boolean_datum, decimal_datum, integer_datum, string_datum,
       CASE WHEN doc_changes.arrived_ts < TIMESTAMPTZ '2025-04-01 00:00:00+00' THEN 1 ELSE 2 END AS load_run
FROM doc_changes
