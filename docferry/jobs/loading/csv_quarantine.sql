WITH data_lines AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1) AS fields
    FROM breed_lines
    WHERE trim(line_text, ' ') <> ''
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id)
)
SELECT file_id, line_no, line_text, len(fields)::INTEGER AS n_fields,
       CASE WHEN len(fields) < 5 THEN 'too_few' ELSE 'too_many' END AS reason
FROM data_lines
WHERE len(fields) <> 5
