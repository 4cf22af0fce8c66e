WITH answers AS (
    SELECT *, CASE WHEN json_type(answer, '$.hits.hits') = 'ARRAY'
                   THEN json_array_length(answer, '$.hits.hits')::INTEGER END AS n_hits
    FROM (SELECT *, TRY_CAST(body AS JSON) AS answer FROM search_responses)
)
SELECT response_id, n_hits, coalesce(n_hits > 0, false) AS has_hits FROM answers
