"""Test each sentiment rule on synthetic text, and the full rule set against a token-by-token reference scorer."""

import math

import pytest

from tablelab.operators.sentiment import (
    HEDGES,
    IDIOMS,
    score_sentiment,
    sentiment_label,
)
from tablelab.plans.reviews import forum_review_sentiment, review_sentiment_full_rules
from tablelab.sources.tables import read_table
from tests.support import read_rows

# Expected valence sum for each text, given good = 2 and bad = -2.
BASIC_RULES = {
    "good": 2,
    "GOOD, good!": 4,
    "not good": 2 * -0.74,
    "not a b c good": 2 * -0.74,
    "not in the mood good": 2,
    "very good": 2.293,
    "very bad": -2.293,
    "very much good": 2 + 0.293 * 0.95,
    "slightly on the bad": -2 + 0.293 * 0.9,
    "not very good": 2.293 * -0.74,
    "very not good": 2 * -0.74 - 0.293 * 0.95,
    "good but bad": 1 - 3,
    "good but good but good": 1 + 3 + 3,
    "": 0,
    None: 0,
}
PHRASE_RULES = {
    "never so good": 2.293 * 1.5,
    "never this good": 2 * 1.5,
    "never this much good": 2 * 1.25,
    "never good": 2 * -0.74,
    "least good": 2 * -0.74,
    "the least bad": -2 * -0.74,
    "at least good": 2,
    "kind of good": 2 - 0.293,
    "sort of bad": -2 + 0.293,
    "mankind of good": 2,
    "kind of kind of good": 2 - 0.293 * 1.95,
    "this is the bomb": 3,
    "the bombs": 0,
    "bad ass": 1.5,
    "does not cut the mustard": 2 * -0.74,
}


def compound(total: float) -> float:
    return round(total / math.sqrt(total * total + 15), 4)


@pytest.mark.parametrize(
    ("phrase_rules", "sums"), [(False, BASIC_RULES), (True, BASIC_RULES | PHRASE_RULES)]
)
def test_each_rule_produces_expected_score(spark, odd_data, phrase_rules, sums):
    texts = spark.createDataFrame(list(enumerate(sums)), "id bigint, text string")
    lexicon = read_table(spark, odd_data, "sentiment_lexicon")
    scored = score_sentiment(texts, "id", "text", lexicon, phrase_rules=phrase_rules)
    assert {row.text: row.compound for row in scored.collect()} == {
        text: compound(sums[text]) for text in sums
    }


def test_labels_change_at_neutral_thresholds(spark):
    scores = spark.createDataFrame(
        [(0.05,), (0.0499,), (-0.0499,), (-0.05,)], "score double"
    )
    labels = [row[0] for row in scores.select(sentiment_label("score")).collect()]
    assert labels == ["Positive", "Neutral", "Neutral", "Negative"]


def test_long_text_is_scored_without_truncation(spark, odd_data):
    texts = spark.createDataFrame(
        [(1, "word " * 400_000 + "not bad")], "id bigint, text string"
    )
    scored = score_sentiment(
        texts, "id", "text", read_table(spark, odd_data, "sentiment_lexicon")
    )
    assert scored.first().compound == compound(1.48)


def merge_phrases(tokens: list[str], vocabulary: set[str]) -> list[str]:
    for length in (3, 2):
        for start in range(len(tokens)):
            words = tokens[start : start + length]
            if (
                " ".join(words) in vocabulary
                and " ".join(words).count(" ") == len(words) - 1 == length - 1
            ):
                tokens[start : start + length] = [" ".join(words)]
    return [token for token in tokens if len(token) > 1]


def reference_score(cleaned_text: str, kinds: dict, valences: dict) -> float:
    tokens = merge_phrases(cleaned_text.split(), {*kinds, *valences})
    total = 0.0
    for position, token in enumerate(tokens):
        if (valence := valences.get(token)) is None:
            continue
        lookback = [token, *tokens[:position][::-1], "", "", ""]
        for distance, decay in ((1, 1), (2, 0.95), (3, 0.9)):
            direction = {"booster": 1, "dampener": -1}.get(
                kinds.get(lookback[distance]), 0
            )
            valence += direction * (-0.293 if valence < 0 else 0.293) * decay
            if (
                distance > 1
                and lookback[distance] == "never"
                and lookback[distance - 1] in ("so", "this")
            ):
                valence *= 1.5 if distance == 2 else 1.25
            elif kinds.get(lookback[distance]) == "negator":
                valence *= -0.74
        if lookback[1] == "least" and lookback[2] not in ("at", "very"):
            valence *= -0.74
        total += valence * (
            1 if "but" not in tokens else 0.5 if position < tokens.index("but") else 1.5
        )
    return compound(total)


@pytest.mark.parametrize("tables", ["odd_data", "medium_data"])
def test_full_rules_match_reference_scorer(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    lexicon = read_rows(data_dir, "sentiment_lexicon")
    kinds = {entry["token"]: entry["kind"] for entry in lexicon} | dict.fromkeys(
        HEDGES, "dampener"
    )
    valences = {entry["token"]: entry["valence"] for entry in lexicon} | IDIOMS
    scored = review_sentiment_full_rules(spark, data_dir).collect()
    assert len(scored) == len(
        {review["review_id"] for review in read_rows(data_dir, "reviews")}
    )
    for review in scored:
        assert review.compound == reference_score(
            review.cleaned_text, kinds, valences
        ), review.cleaned_text


@pytest.mark.parametrize("tables", ["odd_data", "medium_data", "empty_data"])
def test_phrase_table_scores_match_reference_scorer(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    phrases = [
        entry | {"token": entry["phrase"]}
        for entry in read_rows(data_dir, "sentiment_phrases")
    ]
    entries = read_rows(data_dir, "sentiment_lexicon") + phrases
    kinds, valences = (
        {entry["token"]: entry[name] for entry in entries}
        for name in ("kind", "valence")
    )
    scored = forum_review_sentiment(spark, data_dir).collect()
    assert len(scored) == len(
        {review["review_id"] for review in read_rows(data_dir, "forum_reviews")}
    )
    for review in scored:
        assert review.compound == reference_score(
            review.cleaned_text, kinds, valences
        ), review.cleaned_text
