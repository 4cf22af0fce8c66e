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
)
SELECT doc_id, count(*) FILTER (action = 'delete') AS n_deleted,
       count(*) FILTER (action = 'insert') AS n_inserted
FROM (
    SELECT doc_id, 'delete' AS action FROM (FROM mirror EXCEPT ALL FROM source)
    UNION ALL
    SELECT doc_id, 'insert' FROM (FROM source EXCEPT ALL FROM mirror)
)
GROUP BY doc_id
