WITH RECURSIVE documents AS (
    SELECT DISTINCT _index AS index_name, _id AS id, TRY_CAST(_source AS JSON) AS document FROM index_docs
    UNION ALL
    SELECT NULL, response_id::VARCHAR, TRY_CAST(body AS JSON) FROM search_responses
), nodes AS (
    SELECT index_name, id, '' AS field_path, document AS content, 'OBJECT' AS json_kind
    FROM documents
    WHERE json_type(document) = 'OBJECT'
    UNION ALL
    SELECT index_name, nodes.id,
           field_path || '/' || if(json_kind = 'ARRAY', '~*', replace(replace(entry.key, '~', '~0'), '/', '~1')),
           entry.value, entry.type
    FROM (SELECT * FROM nodes WHERE json_kind IN ('OBJECT', 'ARRAY')) AS nodes, json_each(content) AS entry
), kinds AS (
    SELECT index_name, id, field_path,
           CASE WHEN json_kind LIKE '%BIGINT' AND TRY_CAST(content::VARCHAR AS BIGINT) IS NOT NULL THEN 'long'
                WHEN json_kind IN ('UBIGINT', 'DOUBLE') THEN 'double'
                WHEN json_kind = 'VARCHAR' THEN 'string'
                WHEN json_kind <> 'NULL' THEN lower(json_kind)
           END AS value_kind
    FROM nodes
    WHERE field_path <> ''
)
SELECT index_name, field_path, coalesce(string_agg(DISTINCT value_kind, ',' ORDER BY value_kind), '') AS value_kinds,
       count(value_kind) AS n_values, count(DISTINCT id) FILTER (value_kind IS NOT NULL) AS n_docs
FROM kinds
GROUP BY index_name, field_path
