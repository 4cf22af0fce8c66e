SELECT probe.change_id, probe.doc_id, floor(epoch_us(probe.event_ts) * 0.001)::BIGINT AS event_ts,
       CASE WHEN probe.event_ts IS NULL THEN 'undated'
            WHEN base.change_id IS NULL THEN 'unwritten'
            WHEN base.op_type = 'delete' THEN 'deleted'
            ELSE 'live' END AS status,
       base.change_id AS base_change_id, base.doc_version AS base_version,
       floor(epoch_us(base.event_ts) * 0.001)::BIGINT AS base_ts, base.string_datum AS base_string
FROM (SELECT * FROM doc_changes WHERE op_type = 'update') AS probe
LEFT JOIN (SELECT * FROM doc_changes WHERE op_type IN ('index', 'delete')) AS base
    ON base.doc_id = probe.doc_id AND base.event_ts <= probe.event_ts
QUALIFY row_number() OVER (
    PARTITION BY probe.change_id ORDER BY base.event_ts DESC, base.doc_version DESC, base.change_id DESC
) = 1
