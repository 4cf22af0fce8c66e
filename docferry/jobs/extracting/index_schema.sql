WITH documents AS (
    SELECT DISTINCT _index, _id, TRY_CAST(_source AS JSON) AS document FROM index_docs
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
SELECT _index AS index_name, field_name,
       CASE WHEN count(value_kind) = 0 THEN 'null'
            WHEN count(DISTINCT value_kind) = 1 THEN min(value_kind)
            WHEN bool_and(value_kind IN ('long', 'double')) THEN 'double'
            ELSE 'string' END AS field_type,
       count(value_kind) AS n_filled
FROM kinds
GROUP BY _index, field_name
