WITH winners AS (
    SELECT run_no, tenant_id, change_id, op_type
    FROM doc_changes, (VALUES (1), (2)) AS runs(run_no)
    WHERE op_type IN ('index', 'delete') AND (run_no = 2 OR make_timestamp(epoch_us(arrived_ts)) < '2025-06-01')
    QUALIFY row_number() OVER (PARTITION BY run_no, doc_id ORDER BY doc_version DESC, change_id DESC) = 1
)
SELECT run_no, tenant_id, count(*) AS n_docs, max(change_id) AS last_change_id
FROM winners
WHERE op_type = 'index'
GROUP BY run_no, tenant_id
