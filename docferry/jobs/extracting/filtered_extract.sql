SELECT doc_id, tenant_id, string_datum, timestamp_datum
FROM index_rows
WHERE boolean_datum
  AND timestamp_datum >= TIMESTAMPTZ '2025-03-01 00:00:00+00'
  AND timestamp_datum < TIMESTAMPTZ '2025-04-01 00:00:00+00'
