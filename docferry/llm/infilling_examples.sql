WITH hashed AS (
    SELECT doc_id, coalesce(text, '') AS content, sha256('7:' || doc_id) AS digest,
           regexp_extract_all(content, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
           [('0x' || substr(digest, start, 8))::BIGINT FOR start IN [1, 9, 17, 25]] AS draws
    FROM documents
), cut AS (
    SELECT doc_id, content, n,
           least(draws[1] % (n + 1), draws[2] % (n + 1)) AS first_cut,
           greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS second_cut,
           coalesce(array_to_string(lines[1:first_cut], ''), '') AS head,
           coalesce(array_to_string(lines[first_cut + 1:second_cut], ''), '') AS middle,
           coalesce(array_to_string(lines[second_cut + 1:n], ''), '') AS tail,
           CASE WHEN content = '' OR regexp_matches(content, '<[PSM]>') THEN 'plain'
                WHEN draws[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM hashed
)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN length(head) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE content END) AS output_sha256,
       sha256(content) AS restored_sha256
FROM cut
