WITH ranked AS (
    SELECT doc_id, op_type, doc_version, change_id,
           row_number() OVER (PARTITION BY doc_id ORDER BY doc_version DESC, change_id DESC) AS by_version,
           row_number() OVER (PARTITION BY doc_id ORDER BY change_id DESC) AS by_position
    FROM doc_changes
    WHERE op_type IN ('index', 'delete')
)
SELECT doc_id,
       CASE WHEN newest.op_type = 'delete' THEN 'resurrected'
            WHEN latest.op_type = 'delete' THEN 'lost' ELSE 'stale' END AS harm,
       newest.doc_version AS newest_version, latest.doc_version AS last_version
FROM ranked AS newest JOIN ranked AS latest USING (doc_id)
WHERE newest.by_version = 1 AND latest.by_position = 1 AND newest.change_id <> latest.change_id
  AND 'index' IN (newest.op_type, latest.op_type)
