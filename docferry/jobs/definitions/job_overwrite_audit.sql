WITH stages AS (
    SELECT job_id, generate_subscripts(elements, 1)::INTEGER - 1 AS stage_no, unnest(elements) AS stage
    FROM (SELECT job_id, json_extract(TRY_CAST(definition AS JSON), '$.stages[*]') AS elements FROM job_files)
), writing AS (
    SELECT *, stage ->> '$.output' AS index_name FROM stages
    WHERE (stage ->> '$.type') = 'IndexLoad' AND json_type(stage, '$.output') = 'VARCHAR'
), listed AS (
    SELECT job_id, stage, index_name, entry ->> '$' AS environment
    FROM (SELECT *, unnest(json_extract(stage, '$.environments[*]')) AS entry FROM writing)
    WHERE json_type(entry) = 'VARCHAR'
), environments AS (
    SELECT index_name, environment FROM listed UNION SELECT index_name, NULL FROM writing
), scheduled AS (
    FROM listed
    UNION ALL
    SELECT job_id, stage, index_name, environment FROM writing JOIN environments USING (index_name)
    WHERE coalesce(json_type(stage, '$.environments'), 'NULL') = 'NULL'
), loads AS (
    SELECT job_id, environment, index_name,
           json_type(stage, '$.saveMode') IS DISTINCT FROM 'VARCHAR'
               OR (stage ->> '$.saveMode') = 'Overwrite' AS overwrites
    FROM scheduled
)
SELECT environment, index_name, count(DISTINCT job_id) AS n_jobs,
       count(DISTINCT job_id) FILTER (overwrites) AS n_overwriting,
       min(job_id) FILTER (overwrites) AS first_overwriting_job
FROM loads
GROUP BY environment, index_name
HAVING n_jobs > 1 AND n_overwriting > 0
