"""DuckDB SQL implementation of the default fill-in-the-middle transformation on the ``documents`` table."""

FILL_IN_MIDDLE_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[A-Za-z]+|[^A-Za-z]') AS units,
        [('0x' || substr(sha256(concat('1:', doc_id)), start, 8))::BIGINT FOR start IN [1, 9, 17, 25]] AS draws
    FROM (SELECT doc_id, text FROM documents)),
cuts AS (
    SELECT *, len(units) AS n, list_sort([draws[1] % (n + 1), draws[2] % (n + 1)]) AS ends,
        CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
            WHEN draws[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn),
parts AS (
    SELECT *, coalesce(array_to_string(units[1:ends[1]], ''), '') AS head,
        coalesce(array_to_string(units[ends[1] + 1:ends[2]], ''), '') AS middle,
        coalesce(array_to_string(units[ends[2] + 1:n], ''), '') AS tail
    FROM cuts)
SELECT doc_id, n, form,
    if(form = 'plain', NULL, length(head)) AS prefix_chars, if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN concat('<P>', head, '<S>', tail, '<M>', middle)
        WHEN 'spm' THEN concat('<S>', tail, '<P>', head, '<M>', middle) ELSE body END) AS output_sha256,
    sha256(body) AS restored_sha256
FROM parts"""
