WITH steps AS (
    SELECT *,
           count(*) FILTER (op_type <> 'update') OVER in_order AS life,
           row_number() OVER in_order AS step,
           lead(event_ts) OVER in_order AS next_ts
    FROM (SELECT DISTINCT * FROM doc_changes WHERE op_type IN ('index', 'update', 'delete') AND event_ts IS NOT NULL)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY event_ts, doc_version, change_id)
)
SELECT change_id, doc_id, doc_version,
       floor(epoch_us(event_ts) * 0.001)::BIGINT AS valid_from,
       floor(epoch_us(next_ts) * 0.001)::BIGINT AS valid_to,
       last_value(tenant_id IGNORE NULLS) OVER so_far AS tenant_id,
       last_value(boolean_datum IGNORE NULLS) OVER so_far AS boolean_datum,
       last_value(decimal_datum IGNORE NULLS) OVER so_far AS decimal_datum,
       last_value(integer_datum IGNORE NULLS) OVER so_far AS integer_datum,
       last_value(string_datum IGNORE NULLS) OVER so_far AS string_datum
FROM steps
WHERE op_type <> 'delete'
WINDOW so_far AS (PARTITION BY doc_id, life ORDER BY step)
