SELECT 'changes-' || coalesce(strftime(make_timestamp(epoch_us(event_ts)), '%Y.%m'), 'undated') AS index_name,
       change_id, floor(epoch_us(event_ts) * 0.001)::BIGINT AS event_ts
FROM doc_changes
