"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labeling functions vote on every document, and a label model weights their votes. Its posterior
labels train a linear model on hashed features, which can also score texts on which all functions abstain.
"""

import string
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.functions.columns import ColumnOrName
from tablelab.llm.ftrl import FtrlOptimizer, SparseScorer, fit_scorer
from tablelab.llm.learning import (
    Features,
    bounded_sample,
    pair_hashes,
    sqrt_frequencies,
    hash_to_slots,
    token_hashes,
)
from tablelab.llm.quality_rules import SYMBOL, non_blank_lines
from tablelab.llm.text import count_matches, evaluate_once, split_words, text_or_empty
from tablelab.llm.weak_labels import fit_accuracies, posterior, vote

# A labeling function takes a text and its array of words, and returns a vote.
LabelingFunction = Callable[[Column, Column], Column]

SLOT_BITS = 18
DEFAULT_OPTIMIZER = FtrlOptimizer(alpha=2.0, beta=0.1, l1=0.01, l2=0.0, epochs=3)

# Word shapes keep punctuation and map uppercase letters to "A", other letters to "a" and digits to "0".
_CHAR_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)


def _make_frequency_labeler(pattern: str, max_per_word: float) -> LabelingFunction:
    return lambda text, words: vote(
        bad=count_matches(text, pattern) > max_per_word * F.size(words)
    )


def _label_length(_: Column, words: Column) -> Column:
    return vote(bad=F.size(words) < 20)


def _label_repeated_words(_: Column, words: Column) -> Column:
    consecutive_repeats = F.filter(words, lambda word, i: word == F.get(words, i + 1))
    return vote(bad=F.size(consecutive_repeats) > 0.2 * F.size(words))


def _label_repeated_lines(text: Column, _: Column) -> Column:
    return evaluate_once(
        non_blank_lines(text),
        lambda lines: vote(bad=F.size(F.array_distinct(lines)) < 0.6 * F.size(lines)),
    )


def _label_vocabulary(_: Column, words: Column) -> Column:
    """Vote on lexical diversity: in prose, vocabulary size grows as a high power of text length (Heaps' law)."""
    vocabulary = F.filter(
        F.array_distinct(words),
        lambda word: word.rlike(r"^\p{P}?[\p{L}\p{M}'’-]++\p{P}?$"),
    )
    exponent = F.try_divide(F.log1p(F.size(vocabulary)), F.log1p(F.size(words)))
    return evaluate_once(
        exponent,
        lambda value: vote(
            bad=value < 0.75, good=(value > 0.9) & (F.size(words) >= 20)
        ),
    )


def _label_sentences(text: Column, words: Column) -> Column:
    """Vote on whether the number of words per distinct sentence is typical of prose."""
    words_per_sentence = F.size(words) / F.size(
        F.array_distinct(F.split(text, r"[.?!]\s\p{L}"))
    )
    return evaluate_once(
        words_per_sentence,
        lambda value: vote(
            bad=value > 60, good=value.between(5, 25) & (F.size(words) >= 20)
        ),
    )


LABELING_FUNCTIONS: Mapping[str, LabelingFunction] = {
    "length": _label_length,
    "symbols": _make_frequency_labeler(SYMBOL, 0.1),
    "punctuation": _make_frequency_labeler(r"\p{Punct}", 0.45),
    "capitals": _make_frequency_labeler("[A-Z]{2,}", 0.3),
    "exclamations": _make_frequency_labeler("!", 0.1),
    "stutter": _label_repeated_words,
    "repeated_lines": _label_repeated_lines,
    "vocabulary": _label_vocabulary,
    "sentences": _label_sentences,
}


@dataclass(frozen=True)
class QualityModel:
    """The estimated accuracy of each labeling function, and the scorer trained on their weak labels."""

    accuracies: Mapping[str, float]
    scorer: SparseScorer


def style_features(text: str) -> Features:
    """Extract hashed features: words, word shapes, shape bigrams, and indicators for text length and diversity."""
    data = text.encode()
    words = token_hashes(data.lower().split())
    shapes = token_hashes(data.translate(_CHAR_SHAPE_TABLE).split())
    distinct_bigrams, _ = np.unique(pair_hashes(words, words, 1), return_counts=True)
    diversity_bucket = 10 * len(distinct_bigrams) // max(len(words), 1)
    # Indicators contain a space, so they never equal a word. Each is weighted as a quarter of the word count.
    indicators = token_hashes(
        [
            b"any text",
            b"length %d" % len(words).bit_length(),
            b"variety %d" % diversity_bucket,
        ]
    )
    hashes = [
        words,
        shapes,
        pair_hashes(shapes, shapes, 1),
        indicators.repeat(len(words) // 4 + 1),
    ]
    return sqrt_frequencies(hash_to_slots(np.concatenate(hashes), SLOT_BITS))


def fit_quality_model(
    docs: DataFrame,
    labeling_functions: Mapping[str, LabelingFunction] = LABELING_FUNCTIONS,
    *,
    max_examples: int = 10_000,
    optimizer: FtrlOptimizer = DEFAULT_OPTIMIZER,
    text: ColumnOrName = "text",
) -> QualityModel:
    """Estimate labeling function accuracies on all rows, and train the scorer on up to ``max_examples`` distinct texts.

    Null text is treated as empty, and long text is not truncated. Duplicate rows each contribute votes but
    count as one training example. A tied vote gives a label of 0.5. Other columns are ignored. Empty input
    leaves every accuracy at its prior and every score at 0.5.
    """
    texts = docs.select(text_or_empty(text).alias("text"))
    votes = evaluate_once(
        split_words("text"),
        lambda words: F.array(
            *(
                label_fn(F.col("text"), words)
                for label_fn in labeling_functions.values()
            )
        ),
    )
    accuracies = fit_accuracies(texts, votes, len(labeling_functions))
    examples = bounded_sample(texts, max_examples).withColumn(
        "label", posterior(votes, accuracies)
    )
    return QualityModel(
        dict(zip(labeling_functions, accuracies)),
        fit_scorer(examples, style_features, 2**SLOT_BITS, optimizer),
    )


def score_quality(
    docs: DataFrame, scorer: SparseScorer, text: ColumnOrName = "text"
) -> DataFrame:
    """Add ``score``, the probability that the text is high quality, and ``kept``, true for scores of at least 0.5.

    The score depends only on the full text, so duplicate rows get the same score. Null text is treated as
    empty. Existing columns with these names are overwritten, and empty input returns no rows.
    """
    scored = docs.withColumn("score", scorer.probability(docs.sparkSession, text))
    return scored.withColumn("kept", F.col("score") >= 0.5)
