SELECT node_id, visit_no, origin._index AS origin_index, visit.visit_ts, visit.channel, visit.dwell_seconds
FROM nested_docs
LEFT JOIN (
    SELECT node_id, generate_subscripts(visits, 1)::INTEGER AS visit_no, unnest(visits) AS visit
    FROM nested_docs
) USING (node_id)
