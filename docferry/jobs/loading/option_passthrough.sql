SELECT doc_id::VARCHAR AS doc_id, boolean_datum::VARCHAR AS boolean_datum,
       long_datum::VARCHAR AS long_datum, string_datum, true AS compressed
FROM source_rows
