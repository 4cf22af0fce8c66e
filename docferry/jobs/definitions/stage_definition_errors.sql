WITH jobs AS (
    SELECT job_id, TRY_CAST(definition AS JSON) AS job, json_extract(job, '$.stages[*]') AS elements
    FROM job_files
), stages AS (
    SELECT job_id, stage_no, stage, stage ->> '$.type' AS stage_type,
           CASE WHEN json_type(stage, '$.name') = 'VARCHAR' THEN stage ->> '$.name'
                ELSE 'unnamed stage' END AS stage_name,
           CASE stage_type WHEN 'IndexExtract' THEN ['name', 'input', 'outputView']
                ELSE ['name', 'inputView', 'output'] END AS required,
           required || ['type', 'description', 'environments', 'numPartitions', 'partitionBy', 'params']
               || CASE stage_type WHEN 'IndexExtract' THEN ['persist'] ELSE ['saveMode', 'outputMode'] END AS allowed
    FROM (SELECT job_id, generate_subscripts(elements, 1)::INTEGER - 1 AS stage_no, unnest(elements) AS stage
          FROM jobs)
    WHERE stage_type IN ('IndexExtract', 'IndexLoad')
), faults AS (
    SELECT job_id, stage_no, stage_name, entry.key AS config_key,
           CASE WHEN NOT list_contains(allowed, entry.key) THEN 'unknown'
                WHEN NOT CASE
                    WHEN list_contains(required, entry.key) OR entry.key = 'description' THEN entry.type = 'VARCHAR'
                    WHEN entry.key = 'numPartitions'
                        THEN entry.type LIKE '%BIGINT' AND TRY_CAST(entry.value::VARCHAR AS INTEGER) IS NOT NULL
                    WHEN entry.key = 'persist' THEN entry.type = 'BOOLEAN'
                    WHEN entry.key = 'partitionBy' THEN entry.type = 'ARRAY'
                        AND len([1 FOR kind IN json_type(entry.value, '$[*]') IF kind <> 'VARCHAR']) = 0
                    WHEN entry.key = 'saveMode'
                        THEN (entry.value ->> '$') IN ('Append', 'ErrorIfExists', 'Ignore', 'Overwrite')
                    WHEN entry.key = 'outputMode' THEN (entry.value ->> '$') IN ('Append', 'Complete', 'Update')
                    ELSE true END
                THEN 'invalid' END AS error_kind
    FROM stages, json_each(stage) AS entry
    WHERE entry.type <> 'NULL'
    UNION ALL
    SELECT job_id, stage_no, stage_name, config_key, 'missing'
    FROM (SELECT *, unnest(required) AS config_key FROM stages)
    WHERE coalesce(json_type(stage, '$.' || config_key), 'NULL') = 'NULL'
    UNION ALL
    SELECT job_id, NULL, NULL, NULL, 'unreadable'
    FROM jobs
    WHERE json_type(job, '$.stages') IS DISTINCT FROM 'ARRAY'
)
SELECT * FROM faults WHERE error_kind IS NOT NULL
