SELECT 'changes-' || coalesce(strftime(make_timestamp(epoch_us(event_ts)), '%Y.%m'), 'undated') AS index_name,
       count(*) AS n_docs, count(DISTINCT change_id) AS n_changes,
       floor(epoch_us(min(event_ts)) * 0.001)::BIGINT AS first_ts,
       floor(epoch_us(max(event_ts)) * 0.001)::BIGINT AS last_ts
FROM doc_changes
GROUP BY index_name
