WITH steps AS (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY doc_version NULLS FIRST, change_id) AS step
    FROM (
        SELECT * FROM doc_changes WHERE op_type IN ('index', 'update', 'delete')
        UNION ALL BY NAME
        SELECT doc_id, 'index' AS op_type, tenant_id, boolean_datum, decimal_datum, integer_datum, string_datum
        FROM source_rows
    )
), since_reset AS (
    SELECT * FROM steps
    QUALIFY step >= coalesce(max(step) FILTER (op_type <> 'update') OVER (PARTITION BY doc_id), 0)
)
SELECT doc_id,
       arg_max(tenant_id, step) FILTER (tenant_id IS NOT NULL) AS tenant_id,
       arg_max(boolean_datum, step) FILTER (boolean_datum IS NOT NULL) AS boolean_datum,
       arg_max(decimal_datum, step) FILTER (decimal_datum IS NOT NULL) AS decimal_datum,
       arg_max(integer_datum, step) FILTER (integer_datum IS NOT NULL) AS integer_datum,
       arg_max(string_datum, step) FILTER (string_datum IS NOT NULL) AS string_datum,
       max(doc_version) AS doc_version
FROM since_reset
WHERE op_type <> 'delete'
GROUP BY doc_id
