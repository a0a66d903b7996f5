"""Lexicon- and rule-based sentiment scoring, based on Hutto and Gilbert, "VADER" (ICWSM 2014).

Each text is exploded into one row per token with its preceding tokens, joined to the lexicon and
aggregated back to one row per text. When the lexicon is broadcast, tokens are never shuffled.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.functions.columns import ColumnOrName, as_column, quoted
from tablelab.functions.text import clean_text
from tablelab.operators.relational import plan_dimension_join, create_small_table

# Weights from the published VADER model.
BOOST = 0.293
BOOST_BY_DISTANCE = {1: 1.0, 2: 0.95, 3: 0.9}
NEGATION_FACTOR = -0.74
NEVER_SO_BY_DISTANCE = {2: 1.5, 3: 1.25}
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
NORMALIZER = 15
NEUTRAL_THRESHOLD = 0.05

# VADER's two-word dampeners (hedges), and its idioms with their valences.
HEDGES = ("just enough", "kind of", "sort of")
IDIOMS = {
    "bad ass": 1.5,
    "cut the mustard": 2.0,
    "hand to mouth": -2.0,
    "kiss of death": -1.5,
    "the bomb": 3.0,
    "the shit": 3.0,
    "yeah right": -2.0,
}

# Maps each idiom to its valence and each hedge to None.
Phrases = Mapping[str, float | None]
PUBLISHED_PHRASES = dict.fromkeys(HEDGES) | IDIOMS


def sentiment_label(compound: ColumnOrName) -> Column:
    """Label a compound score 'Positive' if >= 0.05, 'Negative' if <= -0.05, and 'Neutral' otherwise."""
    score = as_column(compound)
    is_positive = score >= NEUTRAL_THRESHOLD
    is_negative = score <= -NEUTRAL_THRESHOLD
    return (
        F.when(is_positive, "Positive")
        .when(is_negative, "Negative")
        .otherwise("Neutral")
    )


def score_sentiment(
    df: DataFrame,
    key_col: str,
    text_col: str,
    lexicon: DataFrame,
    *,
    phrase_rules: bool = False,
    phrases: Phrases = PUBLISHED_PHRASES,
) -> DataFrame:
    """Add ``cleaned_text``, a ``compound`` score from -1 to 1 and a ``sentiment`` label.

    ``key_col`` must be unique. ``lexicon`` has one row per ``token`` with its ``kind`` and ``valence``.
    A word's valence is adjusted by boosters, dampeners and negators in the three preceding tokens,
    and by whether it comes before or after the first 'but'. With ``phrase_rules``, 'never so' and
    'never this' intensify, 'least' negates except in 'at least' and 'very least', hedges such as
    'kind of' dampen, and an idiom is treated as one token with its own valence. When ``phrases``
    overlap, the longest match takes precedence, with ties going to the leftmost.
    """
    cleaned_df = df.withColumn("cleaned_text", clean_text(text_col))
    passthrough_cols = [quoted(name) for name in cleaned_df.columns if name != key_col]
    text = F.col("cleaned_text")
    lexicon = lexicon.select("token", "kind", "valence")
    if phrase_rules:
        text = _merge_phrase_tokens(text, phrases)
        lexicon = _add_phrases_to_lexicon(lexicon, phrases)
    matches_df = _match_lexicon(
        _tokenize(cleaned_df, key_col, text, passthrough_cols), lexicon
    )
    return (
        _apply_context_rules(matches_df, phrase_rules)
        .groupBy(key_col)
        .agg(
            *(
                F.expr(f"first({name}) IGNORE NULLS AS {name}")
                for name in passthrough_cols
            ),
            F.expr("coalesce(sum(_valence * _weight), 0) AS _sum"),
        )
        .withColumn(
            "compound", F.expr(f"round(_sum / sqrt(_sum * _sum + {NORMALIZER}), 4)")
        )
        .withColumn("sentiment", sentiment_label("compound"))
        .drop("_sum")
    )


def _phrase_to_token(phrase: str) -> str:
    """Hyphenate a phrase into one token. Cleaned text has no hyphens, so it cannot collide with a word."""
    return phrase.replace(" ", "-")


def _merge_phrase_tokens(text: Column, phrases: Phrases) -> Column:
    """Replace each whole-word phrase match with a single token, using one regex pass per phrase length."""
    for length in sorted({len(phrase.split()) for phrase in phrases}, reverse=True):
        alternatives = "|".join(
            re.escape(phrase) for phrase in phrases if len(phrase.split()) == length
        )
        pattern = rf"(?<!\S)(?=(?:{alternatives})(?!\S))" + " ".join(
            [r"(\S+)"] * length
        )
        text = F.regexp_replace(
            text, pattern, "-".join(f"${i + 1}" for i in range(length))
        )
    return text


def _add_phrases_to_lexicon(lexicon: DataFrame, phrases: Phrases) -> DataFrame:
    entries = [
        {
            "token": _phrase_to_token(phrase),
            "kind": "dampener" if valence is None else "word",
            "valence": valence,
        }
        for phrase, valence in phrases.items()
    ]
    phrases_df = create_small_table(
        lexicon.sparkSession, entries, "token string, kind string, valence double"
    )
    return lexicon.filter(~F.col("token").contains("-")).union(phrases_df)


def _tokenize(
    df: DataFrame, key_col: str, text: Column, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Explode each text into one row per token of two or more characters, keeping at least one row per text.

    ``passthrough_cols`` are populated only on each text's first row, which avoids joining them back later.
    """
    weight = f"CASE WHEN _place < _but THEN {BEFORE_BUT}D WHEN _place > _but THEN {AFTER_BUT}D ELSE 1 END"
    return (
        df.withColumn("_tokens", F.regexp_extract_all(text, F.lit(r"\S\S+"), 0))
        .withColumn("_but", F.expr("nullif(array_position(_tokens, 'but'), 0) - 1"))
        .select("*", F.posexplode_outer("_tokens").alias("_place", "_token"))
        .withColumn("_leads", F.expr("coalesce(_place, 0) = 0"))
        .selectExpr(
            quoted(key_col),
            "_leads",
            "_token",
            f"{weight} AS _weight",
            *(
                f"get(_tokens, _place - {distance}) AS _back_{distance}"
                for distance in BOOST_BY_DISTANCE
            ),
            *(f"if(_leads, {name}, NULL) AS {name}" for name in passthrough_cols),
        )
    )


def _match_lexicon(tokens_df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Look up each token's ``_valence`` and the modifier kinds of the three preceding tokens.

    Tokens without a valence are dropped, except for the first row of each text.
    """
    valences_df = lexicon.filter("kind = 'word'").selectExpr(
        "token AS _token", "valence AS _valence"
    )
    join = plan_dimension_join(lexicon)
    matches_df = join(tokens_df, valences_df, "_token", "left").filter(
        "_valence IS NOT NULL OR _leads"
    )
    modifiers_df = lexicon.filter("kind != 'word'").select("token", "kind")
    for distance in BOOST_BY_DISTANCE:
        join_key = f"_back_{distance}"
        matches_df = join(
            matches_df,
            modifiers_df.toDF(join_key, f"_kind_{distance}"),
            join_key,
            "left",
        )
    return matches_df


def _apply_context_rules(matches_df: DataFrame, phrase_rules: bool) -> DataFrame:
    """Adjust ``_valence`` for modifiers in the preceding tokens, nearest first."""
    valence = F.col("_valence")
    for distance, decay in BOOST_BY_DISTANCE.items():
        signed_boost = f"if(_valence < 0, -1, 1) * {BOOST * decay!r}D"
        adjusted = F.expr(f"""CASE _kind_{distance}
                WHEN 'booster' THEN _valence + {signed_boost}
                WHEN 'dampener' THEN _valence - {signed_boost}
                WHEN 'negator' THEN _valence * {NEGATION_FACTOR}D
                ELSE _valence END""")
        if phrase_rules and distance in NEVER_SO_BY_DISTANCE:
            is_never_so = F.expr(
                f"_back_{distance} = 'never' AND _back_{distance - 1} IN ('so', 'this')"
            )
            adjusted = F.when(
                is_never_so, valence * NEVER_SO_BY_DISTANCE[distance]
            ).otherwise(adjusted)
        matches_df = matches_df.withColumn("_valence", adjusted)
    if phrase_rules:
        negated_by_least = F.expr(
            "_back_1 = 'least' AND coalesce(_back_2, '') NOT IN ('at', 'very')"
        )
        matches_df = matches_df.withColumn(
            "_valence",
            F.when(negated_by_least, valence * NEGATION_FACTOR).otherwise(valence),
        )
    return matches_df
