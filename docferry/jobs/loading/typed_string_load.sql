WITH cleaned AS (
    SELECT row_id, boolean_datum,
           nullif(nullif(trim(COLUMNS(* EXCLUDE (row_id, boolean_datum)), ' '), ''), 'null')
    FROM string_rows
), typed AS (
    SELECT row_id,
           CASE boolean_datum WHEN 'true' THEN true WHEN 'false' THEN false END AS boolean_datum,
           CASE WHEN regexp_full_match(date_datum, '\d{4}-\d\d-\d\d') AND date_datum NOT LIKE '0000%'
                THEN epoch_ms(TRY_CAST(date_datum AS DATE)::TIMESTAMP) END AS date_datum,
           CASE WHEN regexp_full_match(decimal_datum, '[+-]?\d{1,20}(\.\d{1,18})?')
                THEN TRY_CAST(decimal_datum AS DECIMAL(38, 18)) END AS decimal_datum,
           CASE WHEN regexp_full_match(double_datum, '[+-]?\d{1,20}(\.\d{1,18})?([eE][+-]?\d\d?)?')
                THEN TRY_CAST(double_datum AS DOUBLE) END AS double_datum,
           CASE WHEN regexp_full_match(integer_datum, '[+-]?\d+')
                THEN TRY_CAST(integer_datum AS INTEGER) END AS integer_datum,
           CASE WHEN regexp_full_match(long_datum, '[+-]?\d+')
                THEN TRY_CAST(long_datum AS BIGINT) END AS long_datum,
           string_datum,
           CASE WHEN regexp_full_match(time_datum, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN time_datum END AS time_datum,
           CASE WHEN timestamp_datum NOT LIKE '0000%' AND regexp_full_match(
                    timestamp_datum,
                    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))')
                THEN epoch_ms(TRY_CAST(timestamp_datum[:23] AS TIMESTAMP))
                     - CASE timestamp_datum[24] WHEN '-' THEN -60000 ELSE 60000 END * coalesce(
                           TRY_CAST(timestamp_datum[25:26] AS BIGINT) * 60
                           + TRY_CAST(timestamp_datum[28:29] AS BIGINT), 0)
           END AS timestamp_datum
    FROM cleaned
)
SELECT typed.*, concat_ws(',',
           CASE WHEN typed.boolean_datum IS NULL THEN 'boolean_datum' END,
           CASE WHEN typed.date_datum IS NULL AND cleaned.date_datum IS NOT NULL THEN 'date_datum' END,
           CASE WHEN typed.decimal_datum IS NULL AND cleaned.decimal_datum IS NOT NULL THEN 'decimal_datum' END,
           CASE WHEN typed.double_datum IS NULL AND cleaned.double_datum IS NOT NULL THEN 'double_datum' END,
           CASE WHEN typed.integer_datum IS NULL AND cleaned.integer_datum IS NOT NULL THEN 'integer_datum' END,
           CASE WHEN typed.long_datum IS NULL AND cleaned.long_datum IS NOT NULL THEN 'long_datum' END,
           CASE WHEN typed.time_datum IS NULL AND cleaned.time_datum IS NOT NULL THEN 'time_datum' END,
           CASE WHEN typed.timestamp_datum IS NULL AND cleaned.timestamp_datum IS NOT NULL THEN 'timestamp_datum' END
       ) AS bad_columns
FROM typed JOIN cleaned USING (row_id)
