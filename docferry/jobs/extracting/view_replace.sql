SELECT tenant_id, count(*) AS n_docs, count(DISTINCT doc_id) AS n_ids, 12 AS view_columns,
       false AS second_extract_failed
FROM index_rows
GROUP BY tenant_id
