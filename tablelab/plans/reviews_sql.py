"""The review queries in DuckDB SQL."""

from tablelab.plans.common_sql import WHITESPACE


def _clean_text_sql(text: str) -> str:
    for pattern in (
        f"(http|www)[^{WHITESPACE}]+",
        r"@[\pL\pN_]+",
        r"#[\pL\pN_]+",
        rf"[^\pL\pN_{WHITESPACE}]",
    ):
        text = f"regexp_replace({text}, '{pattern}', '', 'g')"
    return f"trim(regexp_replace({text}, '[{WHITESPACE}]+', ' ', 'g'))"


def _apply_modifier_sql(valence: str, modifier_kind: str, decay: float) -> str:
    adjustment = f"if({valence} < 0, -1, 1) * (0.293::DOUBLE * {decay})"
    return f"""CASE {modifier_kind} WHEN 'booster' THEN {valence} + {adjustment} WHEN 'dampener' THEN {valence} - {adjustment}
        WHEN 'negator' THEN {valence} * -0.74 ELSE {valence} END"""


SCORED_CTE = f"""
WITH cleaned AS (
    SELECT DISTINCT *, {_clean_text_sql("lower(coalesce(review_text, ''))")} AS cleaned_text FROM reviews
), tokens AS (
    SELECT review_id, unnest(words) AS token, generate_subscripts(words, 1) AS place, list_position(words, 'but') AS but
    FROM (SELECT review_id, [w FOR w IN string_split(cleaned_text, ' ') IF length(w) > 1] AS words FROM cleaned)
), context AS (
    SELECT *, lag(kind, 1) OVER text AS kind_1, lag(kind, 2) OVER text AS kind_2, lag(kind, 3) OVER text AS kind_3
    FROM tokens LEFT JOIN sentiment_lexicon USING (token) WINDOW text AS (PARTITION BY review_id ORDER BY place)
), valued AS (
    SELECT *, {_apply_modifier_sql("valence", "kind_1", 1)} AS v1, {_apply_modifier_sql("v1", "kind_2", 0.95)} AS v2,
        {_apply_modifier_sql("v2", "kind_3", 0.9)} AS v3
    FROM context WHERE kind = 'word'
), sums AS (
    SELECT review_id, sum(v3 * CASE WHEN place < but THEN 0.5 WHEN place > but THEN 1.5 ELSE 1 END) AS s
    FROM valued GROUP BY review_id
), scored AS (
    SELECT *, coalesce(round(s / sqrt(s * s + 15), 4), 0) AS compound,
        CASE WHEN compound >= 0.05 THEN 'Positive' WHEN compound <= -0.05 THEN 'Negative'
            ELSE 'Neutral' END AS sentiment
    FROM cleaned LEFT JOIN sums USING (review_id)
)"""

SCORED_REVIEWS = (
    f"{SCORED_CTE} SELECT review_id, cleaned_text, compound, sentiment FROM scored"
)

CLEANED_REVIEWS = f"""{SCORED_CTE}
SELECT review_id, cleaned_text, len(regexp_extract_all(cleaned_text, '[^ ]+'))::INT AS n_words FROM cleaned"""

SENTIMENT_SHARES = f"""{SCORED_CTE}
SELECT sentiment, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM scored GROUP BY sentiment"""

MONTHLY_SENTIMENT = f"""{SCORED_CTE}
SELECT product_id, strftime(posted_at, '%Y-%m') AS year_month, count(*) FILTER (sentiment = 'Positive') AS n_positive,
    count(*) FILTER (sentiment = 'Neutral') AS n_neutral, count(*) FILTER (sentiment = 'Negative') AS n_negative,
    avg(compound) AS mean_compound
FROM scored GROUP BY ALL"""
