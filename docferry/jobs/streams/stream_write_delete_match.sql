WITH timely AS (
    SELECT change_id, doc_id, op_type, epoch_us(event_ts) AS moment
    FROM doc_changes
    WHERE abs(epoch_us(event_ts) - epoch_us(arrived_ts)) <= 3600000000
)
SELECT written.change_id AS write_id, written.doc_id, floor(written.moment * 0.001)::BIGINT AS write_ts,
       deleted.change_id AS delete_id, floor(deleted.moment * 0.001)::BIGINT AS delete_ts
FROM (SELECT * FROM timely WHERE op_type IN ('index', 'update')) AS written
LEFT JOIN (SELECT * FROM timely WHERE op_type = 'delete') AS deleted
    ON deleted.doc_id = written.doc_id AND deleted.moment > written.moment
    AND deleted.moment <= written.moment + 86400000000
QUALIFY row_number() OVER (PARTITION BY written.change_id ORDER BY deleted.moment, deleted.change_id) = 1
