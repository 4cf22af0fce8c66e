WITH RECURSIVE descent AS (
    SELECT node_id, node_id AS root_id, 0 AS depth,
           CASE WHEN parent_id IS NULL THEN 'rooted' ELSE 'orphaned' END AS status
    FROM nested_docs
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT node_id FROM nested_docs)
    UNION ALL
    SELECT child.node_id, root_id, depth + 1, status
    FROM descent JOIN nested_docs AS child ON child.parent_id = descent.node_id
)
SELECT node_id, root_id, depth, coalesce(status, 'cyclic') AS status
FROM nested_docs LEFT JOIN descent USING (node_id)
