SELECT doc_id, doc_version, change_id, tenant_id, boolean_datum, decimal_datum, integer_datum, string_datum
FROM (
    SELECT * FROM doc_changes
    WHERE op_type IN ('index', 'delete')
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY doc_version DESC, change_id DESC) = 1
)
WHERE op_type = 'index'
