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
), faulty AS (
    SELECT doc_id FROM (FROM source EXCEPT ALL FROM mirror)
    UNION
    SELECT doc_id FROM (FROM mirror EXCEPT ALL FROM source)
)
SELECT CASE WHEN source.doc_id IS NULL THEN 'delete' ELSE 'index' END AS op_type, faulty.doc_id,
       source.* EXCLUDE (doc_id)
FROM faulty LEFT JOIN source ON faulty.doc_id = source.doc_id
WHERE faulty.doc_id IS NOT NULL
UNION ALL
SELECT 'delete_by_content', * FROM mirror WHERE doc_id IS NULL
