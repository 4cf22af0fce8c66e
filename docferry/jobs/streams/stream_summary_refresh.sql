SELECT
    tenant_id,
    count(*) AS n_docs,
    coalesce(sum(integer_datum), 0)::BIGINT AS integer_sum,
    coalesce(sum(strlen(string_datum)), 0)::BIGINT AS text_bytes
FROM (
    SELECT * FROM doc_changes
    WHERE op_type IN ('index', 'delete')
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY doc_version DESC, change_id DESC) = 1
)
WHERE op_type = 'index'
GROUP BY tenant_id
