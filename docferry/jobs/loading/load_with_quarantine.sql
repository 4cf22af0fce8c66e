SELECT doc_id, CASE WHEN reason IS NULL THEN 'index' ELSE 'quarantine' END AS stored_in, reason,
       strlen(string_datum)::INTEGER AS string_bytes
FROM (
    SELECT *, CASE WHEN NOT isfinite(double_datum) THEN 'not_finite'
                   WHEN strlen(string_datum) > 32766 THEN 'too_long' END AS reason
    FROM source_rows
)
