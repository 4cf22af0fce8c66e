WITH winners AS (
    SELECT * FROM doc_changes
    WHERE op_type IN ('index', 'delete')
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY doc_version DESC, change_id DESC) = 1
)
SELECT doc_id, tenant_id, boolean_datum, decimal_datum, integer_datum, string_datum, doc_version
FROM winners
WHERE op_type = 'index'
UNION ALL
SELECT doc_id, tenant_id, boolean_datum, decimal_datum, integer_datum, string_datum, NULL
FROM source_rows ANTI JOIN winners USING (doc_id)
