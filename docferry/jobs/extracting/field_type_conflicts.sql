WITH documents AS (
    SELECT DISTINCT _index, _id, TRY_CAST(_source AS JSON) AS document FROM index_docs
    WHERE starts_with(_index, 'applog-')
), kinds AS (
    SELECT _index, entry.key AS field_name,
           CASE WHEN entry.type LIKE '%BIGINT' AND TRY_CAST(entry.value::VARCHAR AS BIGINT) IS NOT NULL THEN 'long'
                WHEN entry.type IN ('UBIGINT', 'DOUBLE') THEN 'double'
                WHEN entry.type = 'VARCHAR' THEN 'string'
                WHEN entry.type <> 'NULL' THEN lower(entry.type)
           END AS value_kind
    FROM documents, json_each(document) AS entry
    WHERE json_type(document) = 'OBJECT'
)
SELECT field_name, value_kind, count(*) AS n_docs, count(DISTINCT _index) AS n_indexes,
       min(_index) AS first_index, max(_index) AS last_index
FROM kinds
WHERE value_kind IS NOT NULL
GROUP BY field_name, value_kind
QUALIFY count(*) OVER (PARTITION BY field_name) > 1
