"""Item-item cosine similarity, computed as a tiled matrix product.

A self-join on ratings would shuffle every item pair of every user. Instead, the catalogue is split
into blocks, each user's ratings become one sparse vector per block, and each task accumulates the
vectors' outer products into one block-by-block tile at a time. Only the tile totals are shuffled
rather than individual pairs, and skewed users or items cannot overload a task.

Ratings have the columns ``user``, ``item`` and a positive ``rating``, with one row per user and
item. The catalogue has one row per ``item``; ratings of other items are ignored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.operators.batches import group_batches_by_key
from tablelab.operators.ordering import number_rows
from tablelab.operators.relational import plan_dimension_join
from tablelab.operators.sampling import random_uniform
from tablelab.session import shuffle_partitions
from tablelab.workspace import checkpoint

# A tile of this width uses 64 MB of memory per task.
BLOCK_SIZE = 2048

_PRODUCTS_PER_STEP = 1 << 16
_CELLS_PER_BATCH = 1 << 16
_MIN_SALT_BUCKETS = 4
_CELLS_SCHEMA = "place_a bigint, place_b bigint, co_raters bigint, dot double"


@dataclass(frozen=True)
class _BlockLayout:
    """Catalogue ``items`` with a zero-based index (``place``) in id order, split into blocks of equal ``width``."""

    items: DataFrame
    size: int
    blocks: int
    width: int

    @classmethod
    def of(cls, catalogue: DataFrame, block_size: int) -> Self:
        items = number_rows(catalogue.select("item"), ["item"], "place", start=0)
        size = max(items.count(), 1)
        blocks = math.ceil(size / block_size)
        return cls(items, size, blocks, math.ceil(size / blocks))

    def attach(self, df: DataFrame, item_df: DataFrame, join_key: str) -> DataFrame:
        """Join ``df`` to a dimension table that has at most one row per item."""
        return plan_dimension_join(item_df, self.size)(df, item_df, join_key)


def item_similarity(
    ratings: DataFrame, catalogue: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """``co_raters`` and ``similarity`` of each pair ``item_a < item_b`` that someone rated both of.

    Unrated counts as 0 and nothing is centred, so an item's norm runs over all of its ratings.
    """
    layout = _BlockLayout.of(catalogue, block_size)
    dot_products = checkpoint(
        _dot_products(layout.attach(ratings, layout.items, "item"), layout)
    )
    # An item's dot product with itself is its squared norm.
    norms = dot_products.filter("place_a = place_b").selectExpr(
        "place_a AS place", "sqrt(dot) AS norm"
    )
    return _cosine_similarities(
        dot_products, layout.attach(norms, layout.items, "place"), layout
    )


def approx_item_similarity(
    ratings: DataFrame,
    catalogue: DataFrame,
    threshold: float,
    seed: int,
    oversampling: float = 4000.0,
) -> DataFrame:
    """Return item pairs with an estimated similarity of at least ``threshold``, downsampling popular items.

    Follows DIMSUM (Zadeh and Carlsson, 2013): each rating of an item with ``n`` ratings is sampled with
    probability ``sqrt(oversampling / n)``, capped at 1, and weighted by the inverse probability. Norms
    remain exact. A pair with similarity ``s`` is then estimated from about ``s * oversampling`` users,
    regardless of the total number of ratings.
    """
    layout = _BlockLayout.of(catalogue, BLOCK_SIZE)
    ratings = checkpoint(ratings)
    item_stats = ratings.groupBy("item").agg(
        F.expr("sqrt(sum(rating * rating)) AS norm"),
        F.least(F.lit(1.0), F.sqrt(oversampling / F.count("*"))).alias("chance"),
    )
    norms = checkpoint(layout.attach(item_stats, layout.items, "item"))
    sampled_ratings = (
        layout.attach(ratings, norms, "item")
        .filter(random_uniform(seed, "user", "item") < F.col("chance"))
        .selectExpr("user", "place", "rating / chance AS rating")
    )
    estimates = _cosine_similarities(
        _dot_products(sampled_ratings, layout), norms, layout
    )
    return estimates.filter(F.col("similarity") >= threshold).drop("co_raters")


def _cosine_similarities(
    dot_products: DataFrame, norms: DataFrame, layout: _BlockLayout
) -> DataFrame:
    pairs = dot_products.filter("place_a < place_b")
    norms = norms.select("place", "item", "norm")
    for side in "ab":
        pairs = layout.attach(
            pairs,
            norms.toDF(f"place_{side}", f"item_{side}", f"norm_{side}"),
            f"place_{side}",
        )
    similarity = F.expr("least(1, dot / (norm_a * norm_b)) AS similarity")
    return pairs.select("item_a", "item_b", "co_raters", similarity)


def _dot_products(ratings: DataFrame, layout: _BlockLayout) -> DataFrame:
    """Compute the non-zero upper-triangular entries of the item-item Gram matrix, including the diagonal."""
    entry = f"struct(int(place % {layout.width}) AS slot, double(rating) AS rating)"
    by_block = ratings.groupBy("user", F.expr(f"place DIV {layout.width} AS block"))
    vectors = by_block.agg(F.expr(f"sort_array(collect_list({entry})) AS vector"))
    sum_tiles = partial(_sum_tiles, blocks=layout.blocks, width=layout.width)
    return (
        _tile_inputs(vectors, layout.blocks)
        .mapInArrow(sum_tiles, _CELLS_SCHEMA)
        .groupBy("place_a", "place_b")
        .agg(F.sum("co_raters").alias("co_raters"), F.sum("dot").alias("dot"))
    )


def _tile_inputs(vectors: DataFrame, blocks: int) -> DataFrame:
    """Pair each user's block vectors ``a`` and ``b`` per ``tile``, sorted by tile within each partition."""
    if blocks == 1:
        return vectors.selectExpr("0L AS tile", "vector AS a")
    left_df, right_df = (vectors.toDF("user", f"block_{side}", side) for side in "ab")
    # Salt the partition key to spread the tiles of popular items across many tasks.
    salt_buckets = max(
        shuffle_partitions(vectors.sparkSession) // blocks, _MIN_SALT_BUCKETS
    )
    return (
        left_df.join(right_df, "user")
        .filter("block_a <= block_b")
        .withColumn("tile", F.expr(f"block_a * {blocks} + block_b"))
        .repartition("tile", F.pmod(F.xxhash64("user"), F.lit(salt_buckets)))
        .select("tile", "a", "b")
        .sortWithinPartitions("tile")
    )


def _sum_tiles(
    batches: Iterator[pa.RecordBatch], blocks: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of each tile's vectors and yield the non-zero entries."""
    for tile, tile_batches in group_batches_by_key(batches, "tile"):
        block_a, block_b = divmod(tile, blocks)
        # Store the co-rater count in the imaginary part so that one memory access updates both totals.
        totals = np.zeros(width * width, complex)
        for batch in tile_batches:
            for flat_indices, products in _outer_products(
                batch["a"], None if block_a == block_b else batch["b"], width
            ):
                np.add.at(totals, flat_indices, products + 1j)
        for start in range(0, len(totals), _CELLS_PER_BATCH):
            nonzero_indices = start + np.flatnonzero(
                totals.imag[start : start + _CELLS_PER_BATCH]
            )
            if len(nonzero_indices):
                yield pa.record_batch(
                    {
                        "place_a": block_a * width + nonzero_indices // width,
                        "place_b": block_b * width + nonzero_indices % width,
                        "co_raters": totals.imag[nonzero_indices].astype(np.int64),
                        "dot": totals.real[nonzero_indices],
                    }
                )


def _outer_products(
    a: pa.ListArray, b: pa.ListArray | None, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the flat indices and values of each row's outer product of ``a`` and ``b``, in bounded chunks.

    If ``b`` is None, compute only the upper triangle of the outer product of ``a`` with itself.
    """
    indices_a, ratings_a, lengths_a = _entries(a)
    indices_b, ratings_b, lengths_b = _entries(a if b is None else b)
    end_offsets = np.repeat(np.cumsum(lengths_b), lengths_a)
    pair_counts = (
        end_offsets - np.arange(len(end_offsets))
        if b is None
        else np.repeat(lengths_b, lengths_a)
    )
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(pair_counts) // _PRODUCTS_PER_STEP)) + 1
    )
    for chunk in np.split(np.arange(len(end_offsets)), split_points):
        counts = pair_counts[chunk]
        left = np.repeat(chunk, counts)
        right = np.repeat(end_offsets[chunk] - np.cumsum(counts), counts) + np.arange(
            len(left)
        )
        yield indices_a[left] * np.int64(width) + indices_b[right], ratings_a[
            left
        ] * ratings_b[right]


def _entries(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    indices, ratings = vectors.flatten().flatten()
    return indices.to_numpy(), ratings.to_numpy(), vectors.value_lengths().to_numpy()
