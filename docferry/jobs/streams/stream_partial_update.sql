WITH changes AS (
    SELECT * FROM doc_changes WHERE op_type IN ('index', 'update', 'delete')
    UNION ALL BY NAME
    SELECT doc_id, 'index' AS op_type, tenant_id, boolean_datum, decimal_datum, integer_datum, string_datum
    FROM source_rows
), aged AS (
    SELECT *, rank() OVER (PARTITION BY doc_id ORDER BY doc_version DESC NULLS LAST, change_id DESC) AS age
    FROM changes
), in_force AS (
    SELECT * FROM aged
    QUALIFY (age > min(age) FILTER (op_type <> 'update') OVER (PARTITION BY doc_id)) IS NOT TRUE
)
SELECT doc_id,
       arg_min(doc_version, age) AS doc_version,
       arg_min(change_id, age) AS change_id,
       arg_min(tenant_id, age) FILTER (tenant_id IS NOT NULL) AS tenant_id,
       arg_min(boolean_datum, age) FILTER (boolean_datum IS NOT NULL) AS boolean_datum,
       arg_min(decimal_datum, age) FILTER (decimal_datum IS NOT NULL) AS decimal_datum,
       arg_min(integer_datum, age) FILTER (integer_datum IS NOT NULL) AS integer_datum,
       arg_min(string_datum, age) FILTER (string_datum IS NOT NULL) AS string_datum
FROM in_force
WHERE op_type <> 'delete'
GROUP BY doc_id
