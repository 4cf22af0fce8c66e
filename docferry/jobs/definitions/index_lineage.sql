WITH RECURSIVE stages AS (
    SELECT job_id, unnest(json_extract(TRY_CAST(definition AS JSON), '$.stages[*]')) AS stage FROM job_files
), links AS (
    SELECT DISTINCT reader.stage ->> '$.input' AS upstream, writer.stage ->> '$.output' AS downstream
    FROM stages AS reader JOIN stages AS writer USING (job_id)
    WHERE (reader.stage ->> '$.type') = 'IndexExtract' AND json_type(reader.stage, '$.input') = 'VARCHAR'
      AND (writer.stage ->> '$.type') = 'IndexLoad' AND json_type(writer.stage, '$.output') = 'VARCHAR'
), paths(upstream, downstream, hops) USING KEY (upstream, downstream) AS (
    SELECT upstream, downstream, 1 FROM links
    UNION ALL
    SELECT DISTINCT paths.upstream, links.downstream, hops + 1
    FROM paths JOIN links ON paths.downstream = links.upstream
    WHERE NOT EXISTS (
        SELECT 1 FROM recurring.paths AS known
        WHERE known.upstream = paths.upstream AND known.downstream = links.downstream
    )
)
SELECT upstream AS upstream_index, downstream AS downstream_index, hops
FROM paths
WHERE upstream <> downstream
