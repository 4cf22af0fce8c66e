WITH source AS (
    SELECT doc_id, tenant_id, boolean_datum, date_datum, decimal_datum, double_datum, integer_datum,
           long_datum, string_datum, time_datum, timestamp_datum, null_datum
    FROM source_rows
), mirror AS (
    SELECT doc_id, tenant_id, boolean_datum, date_datum, decimal_datum, double_datum, integer_datum,
           long_datum, string_datum, time_datum, timestamp_datum, null_datum
    FROM index_rows
)
SELECT *
FROM (SELECT 'missing' AS side, * FROM source UNION ALL SELECT 'unexpected', * FROM mirror)
QUALIFY count(DISTINCT side) OVER (
    PARTITION BY doc_id, tenant_id, boolean_datum, date_datum, decimal_datum, double_datum,
                 double_datum = 0 AND signbit(double_datum), integer_datum, long_datum, string_datum,
                 time_datum, floor(epoch_us(timestamp_datum) * 0.001)::BIGINT, null_datum
) = 1
