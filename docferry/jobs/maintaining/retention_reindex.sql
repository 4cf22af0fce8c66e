WITH judged AS (
    SELECT tenant_id, timestamp_datum,
           coalesce(epoch_us(timestamp_datum)
                    < epoch_us(TIMESTAMP '2025-07-01') - retention_days::HUGEINT * 86400000000, false) AS is_expired
    FROM index_rows LEFT JOIN tenants USING (tenant_id)
)
SELECT tenant_id, count(*) FILTER (NOT is_expired) AS n_kept, count(*) FILTER (is_expired) AS n_expired,
       floor(epoch_us(min(timestamp_datum) FILTER (NOT is_expired)) * 0.001)::BIGINT AS oldest_kept_ts
FROM judged
GROUP BY tenant_id
