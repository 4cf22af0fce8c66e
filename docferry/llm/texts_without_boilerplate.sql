WITH lines AS (
    SELECT doc_id, source, generate_subscripts(parts, 1) AS place, unnest(parts) AS line
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
), keyed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines
), boilerplate AS (
    SELECT content FROM keyed WHERE content <> '' GROUP BY content HAVING count(DISTINCT source) >= 5
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (boilerplate.content IS NULL), '') AS text,
           count(*) AS n_lines, count(boilerplate.content) AS n_removed
    FROM keyed LEFT JOIN boilerplate ON keyed.content = boilerplate.content
    GROUP BY doc_id
)
SELECT doc_id, coalesce(cleaned.text, documents.text) AS text, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
