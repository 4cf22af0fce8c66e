WITH logs AS (
    SELECT DISTINCT _index, _id, TRY_CAST(_source AS JSON) AS log
    FROM index_docs
    WHERE starts_with(_index, 'applog-')
)
SELECT _index AS index_name, _id AS document_id,
       CASE WHEN json_type(log, '$.ts') LIKE '%BIGINT' THEN TRY_CAST(log ->> '$.ts' AS BIGINT)
            WHEN regexp_full_match(log ->> '$.ts', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z')
            THEN epoch_ms(TRY_CAST((log ->> '$.ts')[:23] AS TIMESTAMP)) END AS ts_ms,
       CASE WHEN json_type(log, '$.level') = 'VARCHAR' THEN log ->> '$.level' END AS log_level,
       CASE WHEN json_type(log, '$.service') = 'VARCHAR' THEN log ->> '$.service' END AS service,
       CASE WHEN json_type(log, '$.status') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
                 AND regexp_full_match(log ->> '$.status', '\d{1,3}')
            THEN (log ->> '$.status')::INTEGER END AS status,
       CASE json_type(log, '$.tags')
            WHEN 'VARCHAR' THEN [log ->> '$.tags']
            WHEN 'ARRAY' THEN [tag ->> '$' FOR tag IN json_extract(log, '$.tags[*]') IF json_type(tag) = 'VARCHAR']
       END AS tags,
       coalesce(CASE WHEN json_type(log, '$.client') = 'VARCHAR' THEN log ->> '$.client' END,
                CASE WHEN json_type(log, '$.client.host') = 'VARCHAR' THEN log ->> '$.client.host' END) AS client_host
FROM logs
