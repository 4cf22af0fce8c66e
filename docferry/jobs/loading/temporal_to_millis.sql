SELECT node_id,
       CASE WHEN origin IS NOT NULL THEN {
           '_index': origin._index,
           'seen_ts': floor(epoch_us(origin.seen_ts) * 0.001)::BIGINT,
           'local_ts': floor(epoch_us(origin.local_ts) * 0.001)::BIGINT
       } END AS origin,
       list_transform(review_dates, lambda day: epoch_ms(day::TIMESTAMP)) AS review_dates,
       list_transform(visits, lambda visit: CASE WHEN visit IS NOT NULL THEN {
           'visit_ts': floor(epoch_us(visit.visit_ts) * 0.001)::BIGINT,
           'channel': visit.channel,
           'dwell_seconds': visit.dwell_seconds
       } END) AS visits
FROM nested_docs
