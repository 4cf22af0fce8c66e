WITH stages AS (
    SELECT job_id, generate_subscripts(elements, 1)::INTEGER - 1 AS stage_no, unnest(elements) AS stage
    FROM (SELECT job_id, json_extract(TRY_CAST(definition AS JSON), '$.stages[*]') AS elements FROM job_files)
), listed AS (
    SELECT DISTINCT job_id, stage_no, stage, entry ->> '$' AS environment
    FROM (SELECT *, unnest(json_extract(stage, '$.environments[*]')) AS entry FROM stages)
    WHERE json_type(entry) = 'VARCHAR'
), environments AS (
    SELECT job_id, environment FROM listed UNION SELECT job_id, NULL FROM stages
), scheduled AS (
    FROM listed
    UNION ALL
    SELECT job_id, stage_no, stage, environment FROM stages JOIN environments USING (job_id)
    WHERE coalesce(json_type(stage, '$.environments'), 'NULL') = 'NULL'
)
SELECT job_id, stage_no, environment, stage ->> '$.inputView' AS input_view
FROM scheduled AS loads
WHERE (stage ->> '$.type') = 'IndexLoad' AND json_type(stage, '$.inputView') = 'VARCHAR'
  AND NOT EXISTS (
      SELECT 1 FROM scheduled AS earlier
      WHERE earlier.job_id = loads.job_id AND earlier.environment IS NOT DISTINCT FROM loads.environment
        AND earlier.stage_no < loads.stage_no AND json_type(earlier.stage, '$.outputView') = 'VARCHAR'
        AND lower(earlier.stage ->> '$.outputView') = lower(loads.stage ->> '$.inputView')
  )
