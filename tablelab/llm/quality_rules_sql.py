"""DuckDB SQL implementation of the quality rules, which compares word n-grams as strings instead of hashes."""

QUALITY_RULES_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), runs AS (
    SELECT row_no, place, string_agg(word, ' ') OVER ahead AS run FROM placed
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8
), repeated_runs AS (
    SELECT row_no, place FROM runs QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1
), repeated_words AS (
    SELECT row_no, count(DISTINCT covered) AS n
    FROM (SELECT row_no, place + unnest(range(8)) AS covered FROM repeated_runs) GROUP BY row_no
), judged AS (
    SELECT doc_id, source, n_symbols, len(words) AS n_words,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           base_failed OR 10 * n_symbols > n_words OR 2 * n_dup_lines > len(lines) AS rule_failed
    FROM split LEFT JOIN repeated_words USING (row_no)
), hosts AS (
    SELECT source, count(*)::DOUBLE AS n, count_if(rule_failed)::DOUBLE AS failed
    FROM judged WHERE source IS NOT NULL GROUP BY source
), moments AS (
    SELECT *, count(*) OVER () - 1 AS freedom, sum(n) OVER () AS total, sum(failed) OVER () / sum(n) OVER () AS mean,
           sum(n * n) OVER () AS size_squares, sum(failed * failed / n) OVER () AS rate_squares
    FROM hosts
), shrunk AS (
    SELECT source, mean,
           CASE WHEN freedom > 0 AND total > freedom + 1 AND mean > 0 AND mean < 1
                THEN ((rate_squares - total * mean * mean) / (mean * (1 - mean)) - freedom)
                     / (total - size_squares / total - freedom) END AS correlation,
           if(correlation > 0, least(greatest(1 / correlation - 1, 2), 1000), 1000) AS strength,
           (failed + mean * strength) / (n + strength) AS rate,
           rate > 0.5 AND rate - 2 * sqrt(rate * (1 - rate) / (n + strength + 1)) > mean AS rejected
    FROM moments
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT rule_failed AND rejected IS NOT TRUE AS kept, rule_failed, rate AS host_failure_rate,
       rejected IS TRUE AS host_rejected
FROM judged LEFT JOIN shrunk USING (source)
"""
