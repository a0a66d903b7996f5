"""Binary logistic regression with an L2 penalty on all weights, including the intercept.

MLlib does not penalize the intercept, and its solver needs about a hundred passes to converge tightly.
With few features Newton's method needs about six, each a single Spark aggregation. The full Hessian is
quadratic in the number of features, so beyond the first few hundred only its diagonal is computed and
L-BFGS approximates the rest from recent steps. Both methods converge to the same optimum.
"""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.functions.columns import typed_literal
from tablelab.ml.features import FeatureEncoder, feature_matrix
from tablelab.sources.outputs import MODEL, OutputFolder

# Newton's method converges quadratically, so the remaining error is about the square of this tolerance.
_STEP_TOLERANCE = 1e-4
_MAX_PASSES = 500
_MAX_EXACT_HESSIAN_WEIGHTS = 256
_LBFGS_HISTORY_SIZE = 30


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model: a feature encoder, one weight per feature and an intercept."""

    encoder: FeatureEncoder
    weights: Sequence[float]
    intercept: float

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of class 1, the ``predicted`` class and that class's ``confidence``."""
        terms = [
            f"numbers[{index}] * {self.weights[index]!r}D"
            for index in range(len(self.encoder.scalings))
        ]
        terms += [
            f"nvl(get(_weights, active[{slot}]), 0)"
            for slot in range(len(self.encoder.categorical))
        ]
        margin = _balanced_sum_expr([*terms, f"{self.intercept!r}D"])
        return (
            self.encoder.transform(df)
            .withColumn("_weights", typed_literal(self.weights, "array<double>"))
            .withColumn("probability", F.expr(f"1 / (1 + exp(-({margin})))"))
            .withColumn("predicted", F.expr("int(probability > 0.5)"))
            .withColumn("confidence", F.expr("greatest(probability, 1 - probability)"))
            .drop("numbers", "active", "_weights")
        )

    def save(self, folder: OutputFolder) -> None:
        model_json = {
            "encoder": self.encoder.save(folder),
            "weights": self.weights,
            "intercept": self.intercept,
        }
        folder.write_json(MODEL, model_json)

    @classmethod
    def load(cls, folder: OutputFolder) -> Self:
        model_json = folder.read_json(MODEL)
        return cls(
            FeatureEncoder.load(folder, model_json["encoder"]),
            model_json["weights"],
            model_json["intercept"],
        )


def _balanced_sum_expr(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree, since a chain of hundreds of terms nests too deeply for Spark's analyzer."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_expr(terms[:mid])} + {_balanced_sum_expr(terms[mid:])})"
        if mid
        else terms[0]
    )


def fit_logistic(
    df: DataFrame, encoder: FeatureEncoder, label_col: str, penalty: float = 1.0
) -> LogisticModel:
    """Minimize the total log loss on the 0/1 ``label_col`` plus ``penalty`` times half the sum of squared weights."""
    training_df = (
        encoder.transform(df)
        .select("numbers", "active", F.col(label_col).cast("double").alias("label"))
        .persist()
    )
    block_size = min(
        encoder.width + 1, max(_MAX_EXACT_HESSIAN_WEIGHTS, len(encoder.scalings) + 1)
    )
    try:
        weights = _minimize(
            partial(_evaluate_objective, training_df, block_size, penalty),
            encoder.width + 1,
            newton=block_size > encoder.width,
        )
    finally:
        training_df.unpersist()
    intercept, *coefficients = weights.tolist()
    return LogisticModel(encoder, coefficients, intercept)


@dataclass(frozen=True)
class _ObjectiveState:
    """The objective, gradient and Hessian (dense ``block`` plus ``diagonal``) at ``weights``, intercept first."""

    weights: np.ndarray
    objective: float
    gradient: np.ndarray
    block: np.ndarray
    diagonal: np.ndarray

    def descent(self, history: Sequence[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Compute the next step by L-BFGS two-loop recursion over past (step, gradient change) pairs."""
        residual, alphas = self.gradient.copy(), []
        for step, grad_diff in reversed(history):
            alphas.append(step @ residual / (step @ grad_diff))
            residual -= alphas[-1] * grad_diff
        block_residual, diagonal_residual = np.split(residual, [len(self.block)])
        direction = np.concatenate(
            [
                np.linalg.solve(self.block, block_residual),
                diagonal_residual / self.diagonal,
            ]
        )
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
        return -direction


def _minimize(
    evaluate: Callable[[np.ndarray], _ObjectiveState], n_weights: int, *, newton: bool
) -> np.ndarray:
    """Minimize the objective starting from zero weights, halving any step that increases it."""
    history, tolerance = (
        (deque(maxlen=0), _STEP_TOLERANCE)
        if newton
        else (deque(maxlen=_LBFGS_HISTORY_SIZE), _STEP_TOLERANCE**2)
    )
    current = evaluate(np.zeros(n_weights))
    step = current.descent(history)
    for _ in range(_MAX_PASSES):
        if np.abs(step).max() < tolerance:
            return current.weights + step
        candidate = evaluate(current.weights + step)
        # Allow a tiny increase: near convergence, the change in the objective is below its rounding error.
        if candidate.objective > current.objective * (1 + 1e-13):
            step = step / 2
        else:
            history.append((step, candidate.gradient - current.gradient))
            current = candidate
            step = candidate.descent(history)
    raise RuntimeError(f"The logistic model did not converge in {_MAX_PASSES} passes.")


def _evaluate_objective(
    rows: DataFrame, exact: int, penalty: float, weights: np.ndarray
) -> _ObjectiveState:
    """Evaluate the penalized objective and its derivatives by adding per-partition sums element-wise in a shuffle."""
    partial_sums_df = rows.mapInArrow(
        partial(_sum_partition, weights=weights, exact=exact),
        "cell bigint, part double",
    )
    totals = partial_sums_df.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    *offsets, total_size = np.cumsum([1, len(weights), len(weights) - exact, exact**2])
    sums = np.bincount(
        totals["cell"].to_numpy(), totals["total"].to_numpy(), total_size
    )
    (loss,), gradient, diagonal, block = np.split(sums, offsets)
    objective = loss + penalty * weights @ weights / 2
    block = block.reshape(exact, exact) + penalty * np.eye(exact)
    return _ObjectiveState(
        weights, objective, gradient + penalty * weights, block, diagonal + penalty
    )


def _sum_partition(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray, exact: int
) -> Iterator[pa.RecordBatch]:
    sums = sum(
        (_sum_batch(batch, *np.split(weights, [exact])) for batch in batches),
        np.zeros(1),
    )
    yield pa.record_batch({"cell": np.flatnonzero(sums), "part": sums[sums != 0]})


def _sum_batch(
    batch: pa.RecordBatch, dense_weights: np.ndarray, sparse_weights: np.ndarray
) -> np.ndarray:
    """Return the batch's loss, gradient, Hessian diagonal and Hessian block as one flat array.

    Only the features covered by ``dense_weights`` are materialized as a dense matrix.
    """
    numeric = feature_matrix(batch["numbers"])
    active = feature_matrix(batch["active"])
    labels = batch["label"].to_numpy()
    row_indices, col_indices = np.nonzero(active >= 0)[0], active[active >= 0] + 1
    x = np.zeros((len(batch), len(dense_weights)))
    is_dense = col_indices < len(dense_weights)
    (
        x[:, 0],
        x[:, 1 : 1 + numeric.shape[1]],
        x[row_indices[is_dense], col_indices[is_dense]],
    ) = (1, numeric, 1)
    row_indices, col_indices = row_indices[~is_dense], col_indices[~is_dense] - len(
        dense_weights
    )
    margins = x @ dense_weights + np.bincount(
        row_indices, sparse_weights[col_indices], len(batch)
    )
    softplus = np.logaddexp(0, margins)
    probabilities = np.exp(margins - softplus)
    errors = probabilities - labels
    curvature = probabilities * (1 - probabilities)
    sparse_sums = (
        np.bincount(col_indices, per_row[row_indices], len(sparse_weights))
        for per_row in (errors, curvature)
    )
    return np.hstack(
        [
            np.sum(softplus - labels * margins),
            errors @ x,
            *sparse_sums,
            ((x.T * curvature) @ x).ravel(),
        ]
    )
