SELECT change_id, CASE WHEN string_bytes > 32766 THEN 'quarantine' ELSE 'index' END AS stored_in,
       CASE WHEN string_bytes > 32766 THEN 'too_long' END AS reason, string_bytes
FROM (SELECT change_id, strlen(string_datum)::INTEGER AS string_bytes FROM doc_changes)
