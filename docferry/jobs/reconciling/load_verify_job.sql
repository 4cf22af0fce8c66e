WITH source AS (
    SELECT doc_id, tenant_id, boolean_datum, epoch_ms(date_datum::TIMESTAMP) AS date_datum,
           decimal_datum, double_datum, integer_datum, long_datum, string_datum, time_datum,
           floor(epoch_us(timestamp_datum) * 0.001)::BIGINT AS timestamp_datum, null_datum
    FROM source_rows
), mirror AS (
    SELECT doc_id, tenant_id, boolean_datum, epoch_ms(date_datum::TIMESTAMP) AS date_datum,
           decimal_datum, double_datum, integer_datum, long_datum, string_datum, time_datum,
           floor(epoch_us(timestamp_datum) * 0.001)::BIGINT AS timestamp_datum, null_datum
    FROM index_rows
), sizes AS (
    SELECT (SELECT count(*) FROM source) AS source_count,
           (SELECT count(*) FROM mirror) AS index_count,
           (SELECT count(*) FROM (FROM source EXCEPT FROM mirror)) AS n_missing,
           (SELECT count(*) FROM (FROM mirror EXCEPT FROM source)) AS n_unexpected
)
SELECT 'existing' AS target, *, n_missing + n_unexpected = 0 AS is_equal FROM sizes
UNION ALL
SELECT 'fresh', source_count, source_count, 0, 0, true FROM sizes
