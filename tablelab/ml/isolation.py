"""Isolation forest (Liu, Ting and Zhou, ICDM 2008), which MLlib does not provide.

Each tree is fitted on a few hundred rows, so training takes one sampling scan regardless of table
size, and the model is only a few hundred kilobytes. Scoring is vectorized and needs no shuffle.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.functions.columns import typed_literal
from tablelab.ml.features import feature_matrix
from tablelab.operators.ordering import top_k
from tablelab.operators.sampling import random_uniform

_OVERSAMPLE_ROWS = 1000
_TREE_ARRAY_FIELDS = ("split_features", "split_values", "path_lengths")
_TREE_SCHEMA = "tree bigint, split_features array<bigint>, split_values array<double>, path_lengths array<double>"


def expected_path_length(n_rows: int) -> float:
    """Return the average number of random splits needed to isolate one of ``n_rows`` rows."""
    if n_rows <= 2:
        return max(n_rows - 1.0, 0.0)
    return 2 * (math.log(n_rows - 1) + np.euler_gamma) - 2 * (n_rows - 1) / n_rows


@dataclass(frozen=True, eq=False)
class IsolationForest:
    """Complete binary trees, one per array row, where node ``i`` has children ``2i`` and ``2i + 1``.

    A branch that terminates early copies its path length to all its descendant leaves, so every
    traversal has the same depth. The first ``numbers`` features are numeric and split on a threshold.
    The remaining features are category codes and split one-vs-rest.
    """

    sample_size: int
    numbers: int
    split_features: np.ndarray
    split_values: np.ndarray
    path_lengths: np.ndarray

    def raw_score(self, features_col: str) -> Column:
        """Score an array column from -1 to 0. Lower scores mean shorter paths and more anomalous rows."""

        @F.arrow_udf("double")
        def mean_path_length(vectors: pa.Array) -> pa.Array:
            return pa.array(self.mean_path_length(feature_matrix(vectors)))

        return -F.pow(
            2.0,
            mean_path_length(features_col)
            / -(expected_path_length(self.sample_size) or 1.0),
        )

    def mean_path_length(self, points: np.ndarray) -> np.ndarray:
        """Return each point's mean path length, traversing each tree level by level for all points at once."""
        n_leaves = self.path_lengths.shape[1]
        flat_points = points.ravel()
        row_offsets = np.arange(len(points)) * points.shape[1]
        total_length = np.zeros(len(points))
        for split_features, split_values, path_lengths in zip(
            self.split_features, self.split_values, self.path_lengths
        ):
            nodes = np.ones(len(points), np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                feature = split_features.take(nodes)
                split_value = split_values.take(nodes)
                value = flat_points.take(row_offsets + feature)
                nodes += nodes + np.where(
                    feature < self.numbers, value > split_value, value == split_value
                )
            total_length += path_lengths.take(nodes - n_leaves)
        return total_length / len(self.path_lengths)

    def to_json(self) -> dict[str, Any]:
        arrays = {name: getattr(self, name).tolist() for name in _TREE_ARRAY_FIELDS}
        return {"sample_size": self.sample_size, "numbers": self.numbers, **arrays}

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> Self:
        return cls(
            data["sample_size"],
            data["numbers"],
            **{name: np.array(data[name]) for name in _TREE_ARRAY_FIELDS}
        )


def draw_tree_samples(
    df: DataFrame, key: str, n_rows: int, sample_size: int, n_trees: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` of the ``n_rows`` rows of ``df`` per ``tree`` without replacement, each with a ``rank``."""
    pool_size = min(n_trees * sample_size, n_rows)
    # The lowest random draws form a shared pool. Pre-filter with a generous margin to keep the sort small.
    draws_df = df.withColumn("draw", random_uniform(seed, key))
    pool_df = top_k(
        draws_df.filter(F.col("draw") < (2 * pool_size + _OVERSAMPLE_ROWS) / n_rows),
        ["draw", key],
        pool_size,
    )
    rng = np.random.default_rng(seed)
    ranks = [
        (rng.choice(pool_size, sample_size, replace=False) + 1).tolist()
        for _ in range(n_trees)
    ]
    tree_ranks_df = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(typed_literal(ranks, "array<array<int>>"))
    )
    return pool_df.join(
        F.broadcast(
            tree_ranks_df.selectExpr("bigint(pos) AS tree", "explode(col) AS rank")
        ),
        "rank",
    )


def fit_isolation_forest(
    df: DataFrame,
    key: str,
    features_col: str,
    n_numeric: int,
    seed: int,
    n_trees: int = 100,
    max_samples: int = 256,
) -> IsolationForest:
    """Fit ``n_trees`` trees, each on its own random sample of ``df``. ``key`` must be unique."""
    n_rows = df.count()
    if n_rows == 0:
        raise ValueError("An isolation forest needs at least one row.")
    sample_size = min(max_samples, n_rows)

    def fit_tree(group_key: tuple[pa.Scalar, ...], sample: pa.Table) -> pa.Table:
        tree_id = group_key[0].as_py()
        points = feature_matrix(sample.sort_by("rank")[features_col].combine_chunks())
        tree_arrays = grow_tree_with_categories(
            points, n_numeric, np.random.default_rng([seed, tree_id])
        )
        return pa.Table.from_pylist([{"tree": tree_id, **tree_arrays}])

    samples_df = draw_tree_samples(
        df.select(key, features_col), key, n_rows, sample_size, n_trees, seed
    )
    n_partitions = min(n_trees, df.sparkSession.sparkContext.defaultParallelism)
    trees = (
        samples_df.repartition(n_partitions, "tree")
        .groupBy("tree")
        .applyInArrow(fit_tree, _TREE_SCHEMA)
        .toArrow()
        .sort_by("tree")
    )
    return IsolationForest.from_json(
        {"sample_size": sample_size, "numbers": n_numeric, **trees.to_pydict()}
    )


def grow_tree_with_categories(
    points: np.ndarray, n_numeric: int, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    """Run ``grow_tree`` on the numeric features plus an indicator for each non-negative code in the sample."""
    indicators = [
        (index, code)
        for index in range(n_numeric, points.shape[1])
        for code in np.unique(points[:, index])
    ]
    feature_indices, codes = (
        np.array([entry for entry in indicators if entry[1] >= 0], np.int64)
        .reshape(-1, 2)
        .T
    )
    tree = grow_tree(
        np.hstack([points[:, :n_numeric], points[:, feature_indices] == codes]), rng
    )
    is_categorical = tree["split_features"] >= n_numeric
    indicator_indices = tree["split_features"][is_categorical] - n_numeric
    tree["split_features"][is_categorical], tree["split_values"][is_categorical] = (
        feature_indices[indicator_indices],
        codes[indicator_indices],
    )
    return tree


def grow_tree(points: np.ndarray, rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Split on random non-constant features at random thresholds until rows are isolated or max depth is reached."""
    max_depth = (len(points) - 1).bit_length()
    n_leaves = 1 << max_depth
    split_features = np.zeros(n_leaves, np.int64)
    split_values = np.zeros(n_leaves)
    path_lengths = np.zeros(n_leaves)
    stack = [(1, points)]
    while stack:
        node, rows = stack.pop()
        depth = node.bit_length() - 1
        candidate_features = np.flatnonzero((rows != rows[:1]).any(axis=0))
        if depth == max_depth or not len(candidate_features):
            leaf_span = n_leaves >> depth
            path_lengths[node * leaf_span - n_leaves :][:leaf_span] = (
                depth + expected_path_length(len(rows))
            )
            continue
        split_features[node] = candidate_features[rng.integers(len(candidate_features))]
        feature_values = rows[:, split_features[node]]
        split_values[node] = rng.uniform(feature_values.min(), feature_values.max())
        right_mask = feature_values > split_values[node]
        stack += [(2 * node, rows[~right_mask]), (2 * node + 1, rows[right_mask])]
    return {
        "split_features": split_features,
        "split_values": split_values,
        "path_lengths": path_lengths,
    }
