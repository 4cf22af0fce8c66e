WITH source AS (
    SELECT tenant_id, count(*) AS n, sum(long_datum) AS total FROM source_rows GROUP BY tenant_id
), mirror AS (
    SELECT tenant_id, count(*) AS n, sum(long_datum) AS total FROM index_rows GROUP BY tenant_id
)
SELECT coalesce(source.tenant_id, mirror.tenant_id) AS tenant_id,
       coalesce(source.n, 0) AS source_count, coalesce(mirror.n, 0) AS index_count,
       coalesce(source.total, 0)::DECIMAL(38, 0) AS source_sum,
       coalesce(mirror.total, 0)::DECIMAL(38, 0) AS index_sum,
       source_count = index_count AND source_sum = index_sum AS is_match
FROM source FULL JOIN mirror ON source.tenant_id IS NOT DISTINCT FROM mirror.tenant_id
