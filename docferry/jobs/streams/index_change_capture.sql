WITH winners AS (
    SELECT *
    FROM doc_changes, (VALUES (1), (2)) AS runs(run_no)
    WHERE op_type IN ('index', 'delete') AND (run_no = 2 OR make_timestamp(epoch_us(arrived_ts)) < '2025-06-01')
    QUALIFY row_number() OVER (PARTITION BY run_no, doc_id ORDER BY doc_version DESC, change_id DESC) = 1
),
earlier AS (SELECT * FROM winners WHERE op_type = 'index' AND run_no = 1),
later AS (SELECT * FROM winners WHERE op_type = 'index' AND run_no = 2)
SELECT
    doc_id,
    CASE WHEN earlier.run_no IS NULL THEN 'created' WHEN later.run_no IS NULL THEN 'deleted' ELSE 'updated' END AS change,
    earlier.doc_version AS old_doc_version,
    earlier.tenant_id AS old_tenant_id,
    later.doc_version, later.change_id, later.tenant_id,
    later.boolean_datum, later.decimal_datum, later.integer_datum, later.string_datum
FROM earlier FULL JOIN later USING (doc_id)
WHERE earlier.change_id IS DISTINCT FROM later.change_id
