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
), compared AS (
    SELECT coalesce(s.doc_id, m.doc_id) AS doc_id, count(s.doc_id) > 0 AS in_source,
           count(m.present) AS n_index_docs,
           concat_ws(',',
               CASE WHEN bool_or(s.boolean_datum IS DISTINCT FROM m.boolean_datum) THEN 'boolean_datum' END,
               CASE WHEN bool_or(s.date_datum IS DISTINCT FROM m.date_datum) THEN 'date_datum' END,
               CASE WHEN bool_or(s.decimal_datum IS DISTINCT FROM m.decimal_datum) THEN 'decimal_datum' END,
               CASE WHEN bool_or(s.double_datum IS DISTINCT FROM m.double_datum) THEN 'double_datum' END,
               CASE WHEN bool_or(s.integer_datum IS DISTINCT FROM m.integer_datum) THEN 'integer_datum' END,
               CASE WHEN bool_or(s.long_datum IS DISTINCT FROM m.long_datum) THEN 'long_datum' END,
               CASE WHEN bool_or(s.null_datum IS DISTINCT FROM m.null_datum) THEN 'null_datum' END,
               CASE WHEN bool_or(s.string_datum IS DISTINCT FROM m.string_datum) THEN 'string_datum' END,
               CASE WHEN bool_or(s.tenant_id IS DISTINCT FROM m.tenant_id) THEN 'tenant_id' END,
               CASE WHEN bool_or(s.time_datum IS DISTINCT FROM m.time_datum) THEN 'time_datum' END,
               CASE WHEN bool_or(s.timestamp_datum IS DISTINCT FROM m.timestamp_datum) THEN 'timestamp_datum' END
           ) AS changed
    FROM source AS s FULL JOIN (SELECT *, true AS present FROM mirror) AS m ON s.doc_id = m.doc_id
    GROUP BY 1
)
SELECT doc_id,
       CASE WHEN n_index_docs = 0 THEN 'missing' WHEN NOT in_source THEN 'unexpected'
            WHEN changed <> '' THEN 'changed' WHEN n_index_docs > 1 THEN 'repeated' END AS status,
       n_index_docs,
       CASE WHEN status = 'changed' THEN changed ELSE '' END AS changed_columns
FROM compared
WHERE status IS NOT NULL
