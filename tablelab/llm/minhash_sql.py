"""DuckDB SQL that clusters near duplicates by the exact Jaccard similarity of all document pairs sharing a shingle."""

DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT row_number() OVER () AS node, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT node, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM worded),
shingles AS (
    SELECT DISTINCT node, concat_ws(' ', word, lead(word) OVER own, lead(word, 2) OVER own) AS shingle FROM placed
    WINDOW own AS (PARTITION BY node ORDER BY place) QUALIFY place <= greatest(n - 2, 1)),
sets AS (SELECT node, doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (node) GROUP BY ALL),
common AS (SELECT a.node, b.node AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT common.node, other FROM common JOIN sets a USING (node) JOIN sets b ON b.node = other
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)),
reached(node, doc_id) AS (SELECT node, doc_id FROM sets UNION SELECT other, doc_id FROM reached JOIN links USING (node))
SELECT sets.doc_id, n_shingles, min(reached.doc_id) AS component_id, coalesce(sets.doc_id = component_id, false) AS kept
FROM sets JOIN reached USING (node) GROUP BY node, sets.doc_id, n_shingles"""
