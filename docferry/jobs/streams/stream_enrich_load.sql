SELECT change_id, doc_id, doc_changes.tenant_id, floor(epoch_us(arrived_ts) * 0.001)::BIGINT AS arrived_ts,
       tenant_name, plan_name, tenants.tenant_id IS NOT NULL AS tenant_known
FROM doc_changes LEFT JOIN tenants ON doc_changes.tenant_id = tenants.tenant_id
