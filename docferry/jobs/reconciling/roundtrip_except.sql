WITH source AS (
    SELECT doc_id, tenant_id, boolean_datum, date_datum, decimal_datum, double_datum, integer_datum,
           long_datum, string_datum, time_datum, timestamp_datum, null_datum
    FROM source_rows
), mirror AS (
    SELECT doc_id, tenant_id, boolean_datum, date_datum, decimal_datum, double_datum, integer_datum,
           long_datum, string_datum, time_datum, timestamp_datum, null_datum
    FROM index_rows
)
SELECT 'missing' AS side, * FROM (FROM source EXCEPT FROM mirror)
UNION ALL
SELECT 'unexpected', * FROM (FROM mirror EXCEPT FROM source)
