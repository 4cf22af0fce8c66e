SELECT doc_id, tenant_id, boolean_datum, epoch_ms(date_datum::TIMESTAMP) AS date_datum,
       decimal_datum, double_datum, integer_datum, long_datum, string_datum, time_datum,
       floor(epoch_us(timestamp_datum) * 0.001)::BIGINT AS timestamp_datum, null_datum
FROM source_rows
