SELECT doc_id, tenant_id, integer_datum,
       floor(epoch_us(timestamp_datum) * 0.001)::BIGINT AS timestamp_datum
FROM source_rows
