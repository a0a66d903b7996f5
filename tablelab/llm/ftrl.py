"""Logistic regression trained with FTRL-Proximal (McMahan et al., 2013).

Each weight has its own learning rate, which decays as its squared gradients accumulate. L1 regularization
keeps a weight at exactly 0 until its accumulated gradient exceeds the threshold, so the fitted model is sparse.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from tablelab.functions.columns import ColumnOrName
from tablelab.llm.contrast import ClassContrast
from tablelab.llm.learning import WEIGHTS, Example, Features, sharded, sigmoid
from tablelab.llm.workers import apply_text_udf, broadcast_worker_singleton
from tablelab.sources.outputs import MODEL, OutputFolder


@dataclass(frozen=True)
class SparseScorer:
    """Sparse logistic model over ``size`` hashed features, with non-zero ``weights`` at the indices ``slots``."""

    featurize: Callable[[str], Features]
    size: int
    slots: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, featurize: Callable[[str], Features], dense_weights: np.ndarray
    ) -> Self:
        slots = np.flatnonzero(dense_weights)
        return cls(featurize, len(dense_weights), slots, dense_weights[slots])

    def probability(self, spark: SparkSession, text: ColumnOrName) -> Column:
        featurize, size = self.featurize, self.size
        get_dense_weights = broadcast_worker_singleton(
            spark,
            (self.slots, self.weights),
            lambda sparse: np.bincount(*sparse, minlength=size),
        )

        def score(doc_text: str) -> float:
            slots, values = featurize(doc_text)
            return sigmoid(get_dense_weights()[slots] @ values)

        return apply_text_udf(score, "double", text)

    def save(self, folder: OutputFolder) -> None:
        folder.write(
            WEIGHTS,
            folder.spark.createDataFrame(
                pa.table({"slot": self.slots, "weight": self.weights})
            ),
        )
        folder.write_json(MODEL, {"size": self.size})

    @classmethod
    def load(cls, folder: OutputFolder, featurize: Callable[[str], Features]) -> Self:
        """Load a saved model. ``featurize`` must be the same function that was used for training."""
        slots, weights = (
            column.to_numpy() for column in folder.read(WEIGHTS).toArrow().columns
        )
        return cls(featurize, folder.read_json(MODEL)["size"], slots, weights)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal with the per-coordinate learning rate ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float
    beta: float
    l1: float
    l2: float
    epochs: int

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights from the adjusted gradient sums ``z`` and the squared gradient sums ``n``."""
        numerator = np.clip(z, -self.l1, self.l1) - z
        return numerator / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, state: np.ndarray, examples: Iterable[Example]) -> None:
        z_state, n_state = state
        for slots, values, label in examples:
            z, n = z_state[slots], n_state[slots]
            weights = self.weights(z, n)
            gradient = (sigmoid(weights @ values) - label) * values
            updated_n = n + gradient**2
            z_state[slots] = (
                z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
            )
            n_state[slots] = updated_n


def fit_scorer(
    sample: DataFrame,
    featurize: Callable[[str], Features],
    num_features: int,
    optimizer: FtrlOptimizer,
) -> SparseScorer:
    """Fit a scorer on a ``bounded_sample`` with labels in [0, 1]. If the sample is empty, every score is 0.5."""
    with sharded(sample, featurize) as shards:
        state = shards.fit(optimizer.learn, (2, num_features), optimizer.epochs)
    return SparseScorer.of(featurize, optimizer.weights(*state))


def fit_detector(
    sample: DataFrame,
    featurize: Callable[[str], Features],
    num_features: int,
    optimizer: FtrlOptimizer,
) -> SparseScorer:
    """Fit a scorer like ``fit_scorer``, for 0/1 labels where a few rare features identify the positive class.

    Features are scaled by ``ClassContrast`` during training, and the scale factors are then folded into
    the weights. The last slot must be a bias feature present in every text.
    """
    with sharded(sample, featurize) as shards:
        contrast = ClassContrast(shards.texts_per_slot(num_features))
        broadcast_counts = sample.sparkSession.sparkContext.broadcast(contrast.counts)

        def learn_scaled(state: np.ndarray, examples: Iterable[Example]) -> None:
            optimizer.learn(
                state,
                map(ClassContrast(broadcast_counts.value).scale_counted, examples),
            )

        state = shards.fit(learn_scaled, (2, num_features), optimizer.epochs)
        broadcast_counts.destroy()
    return SparseScorer.of(featurize, optimizer.weights(*state) * contrast.scales())
