WITH answers AS (
    SELECT *, CASE WHEN json_type(answer, '$.hits.hits') = 'ARRAY'
                   THEN json_array_length(answer, '$.hits.hits')::INTEGER END AS n_hits
    FROM (SELECT *, TRY_CAST(body AS JSON) AS answer FROM search_responses)
)
SELECT index_name, strftime(make_timestamp(epoch_us(requested_ts)), '%Y-%m') AS request_month,
       count(*) AS n_responses,
       count(*) FILTER (n_hits IS NULL) AS n_failed,
       count(*) FILTER (n_hits = 0) AS n_empty,
       count(n_hits) FILTER (
           (answer -> '$.timed_out')::VARCHAR = 'true'
           OR CASE WHEN json_type(answer, '$._shards.failed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   THEN (answer ->> '$._shards.failed')::DOUBLE > 0 END
       ) AS n_incomplete,
       avg(n_hits) AS mean_hits,
       max(CASE WHEN n_hits IS NOT NULL AND json_type(answer, '$.took') LIKE '%BIGINT'
                THEN TRY_CAST(answer ->> '$.took' AS BIGINT) END) AS max_took
FROM answers
GROUP BY index_name, request_month
