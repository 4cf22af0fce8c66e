WITH hits AS (
    SELECT response_id, answer, unnest(elements) AS hit, generate_subscripts(elements, 1) AS hit_rank
    FROM (
        SELECT response_id, TRY_CAST(body AS JSON) AS answer,
               json_extract(answer, '$.hits.hits[*]') AS elements
        FROM search_responses
    )
), named AS (
    SELECT hit ->> '$._index' AS hit_index, hit ->> '$._id' AS hit_id,
           CASE WHEN json_type(hit, '$._version') LIKE '%BIGINT'
                THEN TRY_CAST(hit ->> '$._version' AS BIGINT) END AS hit_version
    FROM hits
    WHERE json_type(hit, '$._index') = 'VARCHAR' AND json_type(hit, '$._id') = 'VARCHAR'
)
SELECT hit_index, count(*) AS n_hits, count(*) FILTER (_id IS NULL) AS n_gone,
       count(*) FILTER (hit_version < _version) AS n_stale, count(DISTINCT _id) AS n_documents
FROM named
LEFT JOIN (SELECT DISTINCT _index, _id, _version FROM index_docs) ON _index = hit_index AND _id = hit_id
GROUP BY hit_index
