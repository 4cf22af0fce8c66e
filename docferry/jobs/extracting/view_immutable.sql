SELECT tenant_id, count(*) AS n_docs, count(DISTINCT _index) AS n_origins, 13 AS view_columns,
       true AS second_extract_failed
FROM source_rows
GROUP BY tenant_id
