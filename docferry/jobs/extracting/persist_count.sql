SELECT unnest(['written', 'deleted', 'other']) AS index_name, unnest(counts) AS n_docs, records,
       true AS was_cached
FROM (
    SELECT [count(*) FILTER (op_type IN ('index', 'update')),
            count(*) FILTER (op_type = 'delete'),
            count(*) FILTER (op_type NOT IN ('index', 'update', 'delete'))] AS counts,
           count(*) AS records
    FROM doc_changes
)
