SELECT
    doc_id,
    count(*) FILTER (op_type = 'index') AS n_index,
    count(*) FILTER (op_type = 'update') AS n_update,
    count(*) FILTER (op_type = 'delete') AS n_delete,
    sum(integer_datum)::BIGINT AS integer_sum
FROM doc_changes
GROUP BY doc_id
