"""Distributed training of linear models over hashed text features.

Examples are partitioned into shards. In each epoch, every shard trains its own copy of the model, and
the copies are averaged block by block (iterative parameter mixing; McDonald, Hall and Mann, 2010).
Only the model, whose size is fixed in advance, is collected and broadcast.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tablelab.llm.workers import apply_text_udf
from tablelab.operators.relational import look_up_per_group
from tablelab.workspace import checkpoint

# Sparse feature vector for a text: distinct slots (hashed feature indices) and their values.
Features = tuple[np.ndarray, np.ndarray]
Example = tuple[np.ndarray, np.ndarray, float]
# Updates the model state in place with one pass over the examples.
Learner = Callable[[np.ndarray, Iterable[Example]], None]

EXAMPLES_PER_SHARD = 2500

# Name of the table that stores a saved model's weights.
WEIGHTS = "model_weights"

_OVERSAMPLE_ROWS = 100
_CELLS_PER_BLOCK = 2**17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def token_hashes(tokens: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def pair_hashes(first: np.ndarray, second: np.ndarray, offset: int) -> np.ndarray:
    """Hash each pair ``(first[i], second[i + offset])``."""
    shifted = second[offset:]
    return (first[: len(shifted)] + np.uint64(offset)) * _HASH_MULTIPLIER ^ shifted


def hash_to_slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes * _HASH_MULTIPLIER >> np.uint64(64 - bits)).astype(np.int32)


def sqrt_frequencies(slots: np.ndarray) -> Features:
    """Return the square root of each slot's relative frequency, giving unit L2 norm regardless of text length."""
    unique_slots, counts = np.unique(slots, return_counts=True)
    return unique_slots, np.sqrt(counts / max(len(slots), 1), dtype=np.float32)


def sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)


def bounded_sample(rows: DataFrame, limit: int, per: str | None = None) -> DataFrame:
    """Sample at most ``limit`` distinct rows, either overall or stratified by the column ``per``.

    The rows with the lowest hashes are selected, and the hash is added as ``draw``. An approximate distinct
    count sets a prefilter that keeps an oversampled pool of candidates, so only that pool is shuffled. The
    pool is checkpointed, which makes the result cheap to reread.
    """
    hashed_df = rows.withColumns(
        {"draw": F.xxhash64(*rows.columns), "stratum": F.col(per) if per else F.lit(0)}
    )
    fraction = (1.5 * limit + _OVERSAMPLE_ROWS) / F.approx_count_distinct("draw")
    with_fraction_df = look_up_per_group(
        hashed_df,
        hashed_df.groupBy("stratum").agg(fraction.alias("share")),
        ["stratum"],
    )
    candidates_df = checkpoint(
        with_fraction_df.filter(
            F.col("draw") / 2.0**64 + 0.5 <= F.col("share")
        ).distinct()
    )
    cutoff = F.array_max(F.slice(F.sort_array(F.collect_list("draw")), 1, limit))
    with_cutoff_df = look_up_per_group(
        candidates_df,
        candidates_df.groupBy("stratum").agg(cutoff.alias("last")),
        ["stratum"],
    )
    return with_cutoff_df.filter("draw <= last").select(*rows.columns, "draw")


@dataclass(frozen=True)
class TrainingShards:
    """Training ``examples`` with ``features`` and ``label`` columns, split into ``count`` partitions."""

    examples: DataFrame
    count: int

    def fit(self, learn: Learner, shape: tuple[int, int], epochs: int) -> np.ndarray:
        """Train a zero-initialized model state with ``learn``, averaging across shards after each epoch."""
        state = np.zeros(shape, np.float32)
        for _ in range(epochs):
            broadcast_state = self.examples.sparkSession.sparkContext.broadcast(state)
            shard_states = self.examples.mapInArrow(
                partial(_train_partition, broadcast_state, learn),
                "block long, cells binary",
            )
            blocks = sorted(
                shard_states.groupBy("block")
                .applyInArrow(_average_blocks, shard_states.schema)
                .collect()
            )
            broadcast_state.destroy()
            if not blocks:
                break
            state = np.frombuffer(
                b"".join(block.cells for block in blocks), np.float32
            ).reshape(shape)
        return state

    def texts_per_slot(self, size: int) -> np.ndarray:
        """Return the document frequency of each of ``size`` features, with one row per label (0 and 1)."""
        return np.rint(
            self.fit(_count_features_by_class, (2, size), epochs=1) * self.count
        )


@contextmanager
def sharded(
    sample: DataFrame, featurize: Callable[[str], Features]
) -> Iterator[TrainingShards]:
    """Partition a ``bounded_sample`` of ``text`` and ``label`` into shards and cache its features across epochs."""
    num_shards = max(math.ceil(sample.count() / EXAMPLES_PER_SHARD), 1)
    partitioned_df = sample.repartitionById(
        num_shards, F.pmod("draw", F.lit(num_shards)).cast("int")
    ).sortWithinPartitions("draw")
    features = apply_text_udf(
        featurize, "slots array<int>, values array<float>", "text"
    ).alias("features")
    examples = partitioned_df.select(features, F.col("label").cast("double")).persist()
    try:
        yield TrainingShards(examples, num_shards)
    finally:
        examples.unpersist()


def _count_features_by_class(counts: np.ndarray, examples: Iterable[Example]) -> None:
    for slots, _, label in examples:
        counts[int(label), slots] += 1


def _train_partition(
    start: Broadcast, learn: Learner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    state = start.value.copy()
    rows = (
        row
        for batch in batches
        for row in zip(*batch["features"].flatten(), batch["label"])
    )
    learn(
        state,
        (
            (slots.values.to_numpy(), values.values.to_numpy(), label.as_py())
            for slots, values, label in rows
        ),
    )
    for block_id, offset in enumerate(range(0, state.size, _CELLS_PER_BLOCK)):
        yield pa.record_batch(
            {
                "block": [block_id],
                "cells": [state.ravel()[offset : offset + _CELLS_PER_BLOCK].tobytes()],
            }
        )


def _average_blocks(copies: pa.Table) -> pa.Table:
    total = sum(
        np.frombuffer(block_bytes.as_py(), np.float32).astype(np.float64)
        for block_bytes in copies["cells"]
    )
    return pa.table(
        {
            "block": copies["block"][:1],
            "cells": [(total / len(copies)).astype(np.float32).tobytes()],
        }
    )
