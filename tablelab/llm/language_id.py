"""Hierarchical language identification: predict the language family, then the language within that family.

Both stages are linear models over hashed character n-grams. A softmax classifier selects the family.
Within a family, each pair of languages has a one-vs-one support vector machine (SVM), trained only on
those two languages so that it learns just what distinguishes them. The language with the most votes is
the prediction.

The hash space is fixed regardless of the number of languages. Each family stores weights only for the
n-grams in its own training examples, so rare languages and distinct scripts use little memory.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.functions.columns import ColumnOrName, typed_literal
from tablelab.llm.frames import unique_column_name, flatten_struct
from tablelab.llm.language_families import FAMILIES, group_languages
from tablelab.llm.learning import (
    WEIGHTS,
    Example,
    Features,
    bounded_sample,
    pair_hashes,
    sqrt_frequencies,
    sharded,
    sigmoid,
    hash_to_slots,
)
from tablelab.llm.workers import apply_text_udf, broadcast_worker_singleton
from tablelab.sources.outputs import MODEL, OutputFolder
from tablelab.workspace import checkpoint_with_aggregates

UNDETERMINED = "und"
SLOT_BITS = 16

_STEP, _PENALTY = 1.0, 1e-5
_PROFILE_SLOTS = 4096
_LETTERS = re.compile(r"[^\W\d_]+")


def character_features(text: str) -> Features:
    """Extract hashed character 1- to 3-grams from the text's distinct lowercase words."""
    normalized_text = f" {' '.join(dict.fromkeys(_LETTERS.findall(text.lower())))} "
    unigrams = np.frombuffer(normalized_text.encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    bigrams = pair_hashes(unigrams, unigrams, 1)
    return sqrt_frequencies(
        hash_to_slots(
            np.concatenate([unigrams, bigrams, pair_hashes(bigrams, unigrams, 2)]),
            SLOT_BITS,
        )
    )


class ClassifierHierarchy:
    """Packs all classifiers into one flat vector of ``size`` weights.

    The family classifier's weights come first, ordered by slot, followed by one block per family for its
    one-vs-one classifiers. ``duels`` lists each family's language pairs.
    """

    def __init__(
        self,
        languages: Sequence[str],
        families: Sequence[Sequence[int]],
        slots: Sequence[Sequence[int]],
    ):
        """For each family, ``families`` holds its indices into ``languages`` and ``slots`` its n-gram slots."""
        self.languages = languages
        self.families = families
        self.slots = [np.int32(family_slots) for family_slots in slots]
        self.family_of = {
            language_id: family_id
            for family_id, family in enumerate(families)
            for language_id in family
        }
        self.duels = [list(combinations(family, 2)) for family in families]
        # Each language's target (+1 or -1) for every one-vs-one classifier in its family; 0 if it is not in the pair.
        self._sides = {
            language_id: np.float32(
                [
                    (language_id == positive) - (language_id == negative)
                    for positive, negative in self.duels[family_id]
                ]
            )
            for language_id, family_id in self.family_of.items()
        }
        all_slots = np.concatenate([np.int32([]), *self.slots])
        family_ids = np.repeat(
            np.arange(len(families), dtype=np.int32),
            np.intp([len(family_slots) for family_slots in self.slots]),
        )
        self._owners = family_ids[np.argsort(all_slots, kind="stable")]
        self._owners_per_slot = np.bincount(all_slots, minlength=2**SLOT_BITS)
        self._slot_ends = np.cumsum(self._owners_per_slot)
        self._blocks = np.cumsum(
            [
                len(all_slots),
                *(
                    len(family_slots) * len(pairs)
                    for family_slots, pairs in zip(slots, self.duels)
                ),
            ]
        )
        self.size = int(self._blocks[-1])

    def learn(self, state: np.ndarray, examples: Iterable[Example]) -> None:
        """Run SGD on the family log loss and the one-vs-one hinge loss, with L2 regularization."""
        # L2 decay shrinks all weights at every step, so track it as a single scale factor and apply it at the end.
        weights, scale = state.reshape(-1), 1.0
        for slots, values, label in examples:
            family_id = self.family_of[int(label)]
            targets = self._sides[int(label)]
            weight_indices, feature_values = self._family_cells(slots, values)
            errors = -self._chances(
                weight_indices, scale * weights[weight_indices] * feature_values
            )
            errors[family_id] += 1
            pair_weights, rows, row_values = self._duel_rows(
                weights, family_id, slots, values
            )
            hinge_updates = np.where(
                scale * (row_values @ pair_weights[rows]) * targets < 1, targets, 0
            )
            scale *= 1 - _STEP * _PENALTY
            weights[weight_indices] += (
                errors[self._owners[weight_indices]] * feature_values * (_STEP / scale)
            )
            pair_weights[rows] += np.outer(row_values, hinge_updates * (_STEP / scale))
        weights *= scale

    def decide(
        self, weights: np.ndarray, slots: np.ndarray, values: np.ndarray
    ) -> tuple[str, float]:
        """Return the language with the most votes in the most probable family, and its confidence score.

        Ties go to the language with the largest minimum margin.
        """
        weight_indices, feature_values = self._family_cells(slots, values)
        family_probs = self._chances(
            weight_indices, weights[weight_indices] * feature_values
        )
        pair_weights, rows, row_values = self._duel_rows(
            weights, family_probs.argmax(), slots, values
        )
        margins = row_values @ pair_weights[rows]
        candidates = []
        for language_id in self.families[family_probs.argmax()]:
            signed_margins = (margins * self._sides[language_id])[
                self._sides[language_id] != 0
            ]
            candidates.append(
                (
                    np.count_nonzero(signed_margins > 0),
                    signed_margins.min(initial=np.inf),
                    -language_id,
                )
            )
        _, min_margin, negated_language_id = max(candidates)
        return self.languages[-negated_language_id], float(
            family_probs.max()
        ) * sigmoid(2 * min_margin)

    def _family_cells(
        self, slots: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the family classifier's weight indices for a text's n-grams, and the feature value for each."""
        counts = self._owners_per_slot[slots]
        weight_indices = np.repeat(
            self._slot_ends[slots] - np.cumsum(counts), counts
        ) + np.arange(counts.sum())
        return weight_indices, np.repeat(values, counts)

    def _chances(
        self, weight_indices: np.ndarray, weighted_values: np.ndarray
    ) -> np.ndarray:
        logits = np.bincount(
            self._owners[weight_indices], weighted_values, len(self.families)
        )
        exp_logits = np.exp(logits - logits.max())
        return exp_logits / exp_logits.sum()

    def _duel_rows(
        self, weights: np.ndarray, family_id: int, slots: np.ndarray, values: np.ndarray
    ) -> tuple:
        """Return a family's weight matrix (one column per language pair) and a text's row indices and feature values."""
        family_slots = self.slots[family_id]
        pair_weights = weights[
            self._blocks[family_id] : self._blocks[family_id + 1]
        ].reshape(len(family_slots), len(self.duels[family_id]))
        rows = np.searchsorted(family_slots, slots)
        is_known = family_slots.take(rows, mode="clip") == slots
        return pair_weights, rows[is_known], values[is_known]


@dataclass(frozen=True)
class LanguageModel:
    """A classifier hierarchy and its trained ``weights``."""

    hierarchy: ClassifierHierarchy
    weights: np.ndarray

    def save(self, folder: OutputFolder) -> None:
        nonzero_indices = np.flatnonzero(self.weights)
        hierarchy = self.hierarchy
        folder.write(
            WEIGHTS,
            folder.spark.createDataFrame(
                pa.table(
                    {"cell": nonzero_indices, "weight": self.weights[nonzero_indices]}
                )
            ),
        )
        folder.write_json(
            MODEL,
            [
                hierarchy.languages,
                hierarchy.families,
                [family_slots.tolist() for family_slots in hierarchy.slots],
            ],
        )

    @classmethod
    def load(cls, folder: OutputFolder) -> Self:
        hierarchy = ClassifierHierarchy(*folder.read_json(MODEL))
        weights_table = folder.read(WEIGHTS).toArrow()
        weights = np.zeros(hierarchy.size, np.float32)
        weights[weights_table["cell"].to_numpy()] = weights_table["weight"].to_numpy()
        return cls(hierarchy, weights)


def fit_language_model(
    docs: DataFrame,
    *,
    examples_per_language: int = 2500,
    epochs: int = 3,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_languages: int = 10_000,
    max_weights: int = 2**25,
    lang: ColumnOrName = "lang",
    text: ColumnOrName = "text",
) -> LanguageModel:
    """Train a model on a sample of at most ``examples_per_language`` distinct texts per language.

    Rows with a null language or no letters are ignored. The model is broadcast to every executor, so exceeding
    ``max_languages`` or ``max_weights`` raises ``ValueError`` before it is collected; it is never truncated.
    """
    labeled_df = (
        docs.select(text, lang)
        .toDF("text", "lang")
        .dropna()
        .filter(F.col("text").rlike(r"\p{L}"))
    )
    sample = bounded_sample(labeled_df, examples_per_language, per="lang")
    languages = sorted(
        row.lang for row in sample.select("lang").distinct().take(max_languages + 1)
    )
    _check_model_limit("max_languages", max_languages, len(languages))
    language_id = (
        F.array_position(typed_literal(languages, "array<string>"), F.col("lang")) - 1
    )
    with sharded(sample.withColumn("label", language_id), character_features) as shards:
        hierarchy = _arrange(shards.examples, languages, families, max_weights)
        return LanguageModel(
            hierarchy, shards.fit(hierarchy.learn, (1, hierarchy.size), epochs)[0]
        )


def _arrange(
    examples: DataFrame,
    languages: Sequence[str],
    known_families: Mapping[str, Sequence[str]],
    max_weights: int,
) -> ClassifierHierarchy:
    """Build the hierarchy, deriving the families and their n-gram slots from per-language feature sums."""
    exploded_df = examples.selectExpr(
        "int(label) AS label", "inline(arrays_zip(features.slots, features.values))"
    )
    totals_df, row_count = checkpoint_with_aggregates(
        exploded_df.groupBy("label", "slots").sum("values"), "count(*)"
    )
    _check_model_limit("max_weights", max_weights, row_count)
    labels, slots, totals = (
        column.to_numpy() for column in totals_df.toArrow().columns
    )
    profiles = np.zeros((len(languages), _PROFILE_SLOTS), np.float32)
    np.add.at(profiles, (labels, slots % _PROFILE_SLOTS), totals)
    families = group_languages(languages, profiles, known_families)
    hierarchy = ClassifierHierarchy(
        languages,
        families,
        [np.unique(slots[np.isin(labels, family)]) for family in families],
    )
    _check_model_limit("max_weights", max_weights, hierarchy.size)
    return hierarchy


def _check_model_limit(name: str, limit: int, required: int) -> None:
    if required > limit:
        raise ValueError(f"These languages need a model beyond {name} = {limit}.")


def identify_language(
    docs: DataFrame, model: LanguageModel, text: ColumnOrName = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and a confidence ``score`` in [0, 1].

    Text that is null or has no letters is labeled ``und`` with score 0, as is all text if the model had no
    training data. Long texts are not truncated, exact ties go to the first language code, and duplicate rows get
    identical predictions. Existing columns with these names are overwritten, and empty input gives empty output.
    """
    model_data = (
        model.hierarchy.languages,
        model.hierarchy.families,
        model.hierarchy.slots,
        model.weights,
    )
    get_model = broadcast_worker_singleton(
        docs.sparkSession,
        model_data,
        lambda data: (ClassifierHierarchy(*data[:3]), data[3]),
    )

    def predict(doc_text: str) -> tuple[str, float]:
        hierarchy, weights = get_model()
        if not hierarchy.languages or not any(map(str.isalpha, doc_text)):
            return UNDETERMINED, 0.0
        return hierarchy.decide(weights, *character_features(doc_text))

    prediction_col = unique_column_name(docs, "language")
    return flatten_struct(
        docs.withColumn(
            prediction_col,
            apply_text_udf(predict, "lang_pred string, score double", text),
        ),
        prediction_col,
    )
