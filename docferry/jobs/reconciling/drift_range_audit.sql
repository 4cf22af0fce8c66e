WITH both_sides AS (
    SELECT true AS in_source, * EXCLUDE (_index) FROM source_rows
    UNION ALL BY NAME
    SELECT false AS in_source, * FROM index_rows
), marked AS (
    SELECT doc_id, in_source,
           count(DISTINCT in_source) OVER (
               PARTITION BY doc_id, tenant_id, boolean_datum, date_datum, decimal_datum, double_datum,
                            double_datum = 0 AND signbit(double_datum), integer_datum, long_datum, string_datum,
                            time_datum, floor(epoch_us(timestamp_datum) * 0.001)::BIGINT, null_datum
           ) = 1 AS is_alone
    FROM both_sides
)
SELECT range_width, doc_id - (doc_id % range_width + range_width) % range_width AS range_start,
       count(*) FILTER (in_source) AS source_count, count(*) FILTER (NOT in_source) AS index_count,
       count(*) FILTER (is_alone AND in_source) AS n_missing,
       count(*) FILTER (is_alone AND NOT in_source) AS n_unexpected
FROM marked, (VALUES (16), (1024), (65536)) AS widths(range_width)
GROUP BY range_width, range_start
HAVING bool_or(is_alone)
