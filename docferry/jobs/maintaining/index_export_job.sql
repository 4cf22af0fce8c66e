SELECT *, coalesce(strftime(make_timestamp(epoch_us(timestamp_datum)), '%Y-%m'), 'undated') AS export_month
FROM (
    SELECT doc_id, tenant_id, boolean_datum, date_datum, decimal_datum, double_datum, integer_datum,
           long_datum, string_datum, time_datum, timestamp_datum, null_datum
    FROM index_rows
)
