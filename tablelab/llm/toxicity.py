"""Score texts for toxicity with a sparse logistic model over hashed word n-grams and skip-grams."""

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.functions.columns import ColumnOrName
from tablelab.llm.ftrl import FtrlOptimizer, SparseScorer, fit_detector
from tablelab.llm.learning import (
    Features,
    bounded_sample,
    pair_hashes,
    sigmoid,
    hash_to_slots,
    token_hashes,
)
from tablelab.llm.text import text_or_empty
from tablelab.llm.workers import apply_text_udf, broadcast_worker_singleton
from tablelab.operators.relational import broadcast_if_small

# Words and pairs hash into separate slot ranges, so the far more numerous pairs never collide with a word.
WORD_BITS, PAIR_BITS = 20, 18
BIAS_SLOT = 2**WORD_BITS + 2**PAIR_BITS
# A gap of 1 gives bigrams; gaps of 2 and 3 give skip-grams that skip one or two words.
PAIR_GAPS = (1, 2, 3)
PAIR_FEATURE_VALUE = 0.3
# Size of the smallest sliding window that is scored.
WINDOW_WORDS = 200

DEFAULT_OPTIMIZER = FtrlOptimizer(alpha=2.0, beta=1.0, l1=0.6, l2=0.0, epochs=5)

_TOKEN = re.compile(r"\w+")


def word_features(text: str) -> Features:
    """Extract hashed presence features for lowercased words and nearby word pairs, with mild length normalization."""
    slots_by_gap = _slots_by_gap(text)
    slots, _ = np.unique(
        np.concatenate([*slots_by_gap, np.int32([BIAS_SLOT])]), return_counts=True
    )
    values = _feature_values(slots) / _length_norm(len(slots_by_gap[0]))
    values[-1] = 1
    return slots, values


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    examples_per_class: int = 5000,
    optimizer: FtrlOptimizer = DEFAULT_OPTIMIZER,
    label: str = "toxic",
    text: ColumnOrName = "text",
    doc_id: str = "doc_id",
) -> SparseScorer:
    """Train a classifier on a stratified sample of at most ``examples_per_class`` texts per class.

    Stratifying retains far more of the rare toxic texts, and scores reflect the sample's class balance.
    ``labels`` is sampled first, so unsampled texts are never shuffled. Null ids and labels are ignored,
    an id is toxic if any of its labels is, and identical examples are deduplicated. With only one class
    the model always predicts that class, and with no labels every score is 0.5.
    """
    valid_labels = labels.select(
        F.col(doc_id).alias("id"), F.col(label).cast("boolean").alias("label")
    ).dropna()
    sampled_labels = bounded_sample(
        valid_labels.groupBy("id").agg(F.max("label").alias("label")),
        examples_per_class,
        per="label",
    )
    texts = docs.select(F.col(doc_id).alias("id"), text_or_empty(text).alias("text"))
    examples = texts.join(
        broadcast_if_small(sampled_labels, 2 * examples_per_class), "id"
    ).select("text", "label")
    sample = bounded_sample(examples, examples_per_class, per="label")
    return fit_detector(sample, word_features, BIAS_SLOT + 1, optimizer)


def score_toxicity(
    docs: DataFrame, model: SparseScorer, text: ColumnOrName = "text"
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and ``predicted``, 1 if ``score >= 0.5`` and 0 otherwise.

    The score is the maximum over sliding windows, so surrounding non-toxic text cannot dilute a toxic passage.
    Windows overlap by half and cover the whole text. Their size starts at ``WINDOW_WORDS`` words and doubles
    until one window spans the text, so scattered evidence also accumulates.

    The score depends only on the text, which is not truncated, so duplicate rows get the same score. Null or
    empty text gets the model's base rate. Existing columns with these names are overwritten, and empty input
    yields empty output.
    """
    n_features = model.size
    sparse_weights = (model.slots, model.weights)
    get_weights = broadcast_worker_singleton(
        docs.sparkSession,
        sparse_weights,
        lambda data: np.bincount(*data, minlength=n_features),
    )
    scored = docs.withColumn(
        "score",
        apply_text_udf(
            lambda doc: sigmoid(_max_window_margin(doc, get_weights())), "double", text
        ),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _slots_by_gap(text: str) -> list[np.ndarray]:
    """Return the feature slots of the words, followed by those of the pairs at each gap, all in text order."""
    word_hashes = token_hashes(" ".join(_TOKEN.findall(text.lower())).encode().split())
    pair_slots = (
        hash_to_slots(pair_hashes(word_hashes, word_hashes, gap), PAIR_BITS)
        + 2**WORD_BITS
        for gap in PAIR_GAPS
    )
    return [hash_to_slots(word_hashes, WORD_BITS), *pair_slots]


def _feature_values(slots: np.ndarray) -> np.ndarray:
    return np.where(slots < 2**WORD_BITS, np.float32(1), np.float32(PAIR_FEATURE_VALUE))


def _length_norm(n_words: int | np.ndarray) -> float | np.ndarray:
    return (1 + n_words / 200) ** 0.5


def _max_window_margin(text: str, weights: np.ndarray) -> float:
    """Return the maximum margin over the ``word_features`` of all windows, skipping zero-weight features."""
    slots_by_gap = _slots_by_gap(text)
    positions = [np.flatnonzero(weights[slots]) for slots in slots_by_gap]
    active_slots = np.concatenate(
        [slots[pos] for slots, pos in zip(slots_by_gap, positions)]
    )
    first_pos = np.concatenate(positions)
    last_pos = np.concatenate(
        [pos + gap for pos, gap in zip(positions, (0, *PAIR_GAPS))]
    )
    n_words = len(slots_by_gap[0])
    stride = WINDOW_WORDS // 2
    max_margin = -np.inf
    while True:
        window_starts = np.arange(0, max(n_words - stride, 1), stride)
        # A feature starts in two overlapping windows and counts once in each one that also contains its last word.
        candidate_windows = first_pos // stride - np.array([[0], [1]])
        in_window = (
            (candidate_windows >= 0)
            & (candidate_windows < len(window_starts))
            & (last_pos < (candidate_windows + 2) * stride)
        )
        windows, slots = np.divmod(
            np.unique((candidate_windows * len(weights) + active_slots)[in_window]),
            len(weights),
        )
        weighted_sums = np.bincount(
            windows, weights[slots] * _feature_values(slots), len(window_starts)
        )
        max_margin = max(
            max_margin,
            (
                weighted_sums
                / _length_norm(np.minimum(n_words - window_starts, 2 * stride))
            ).max(),
        )
        if len(window_starts) == 1:
            return max_margin + weights[BIAS_SLOT]
        stride *= 2
