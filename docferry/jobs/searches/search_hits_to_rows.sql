WITH hits AS (
    SELECT response_id, answer, unnest(elements) AS hit, generate_subscripts(elements, 1) AS hit_rank
    FROM (
        SELECT response_id, TRY_CAST(body AS JSON) AS answer,
               json_extract(answer, '$.hits.hits[*]') AS elements
        FROM search_responses
    )
)
SELECT response_id, hit_rank::INTEGER AS hit_rank,
       CASE WHEN json_type(hit, '$._index') = 'VARCHAR' THEN hit ->> '$._index' END AS hit_index,
       CASE WHEN json_type(hit, '$._id') = 'VARCHAR' THEN hit ->> '$._id' END AS hit_id,
       CASE WHEN json_type(hit, '$._version') LIKE '%BIGINT'
            THEN TRY_CAST(hit ->> '$._version' AS BIGINT) END AS hit_version,
       CASE WHEN json_type(hit, '$._score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (hit ->> '$._score')::DOUBLE END AS score,
       CASE WHEN json_type(answer, '$.hits.total') LIKE '%BIGINT'
            THEN TRY_CAST(answer ->> '$.hits.total' AS BIGINT)
            WHEN json_type(answer, '$.hits.total.value') LIKE '%BIGINT'
            THEN TRY_CAST(answer ->> '$.hits.total.value' AS BIGINT) END AS total_hits
FROM hits
