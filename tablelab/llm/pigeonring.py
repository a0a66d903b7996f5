"""Hamming distance similarity join on 64-bit fingerprints, using the pigeonring principle (Qin and Xiao, 2018).

Split the bits into m segments arranged in a ring. If two fingerprints differ in at most d bits,
there is a segment from which every chain of l consecutive segments differs in at most l * d / m bits.
The segments on which such a chain must match exactly serve as shuffle keys. Within each bucket, pairs
are pruned by the chains' cumulative distances, and the remaining candidates get the full Hamming check.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.llm.frames import lookup_join
from tablelab.workspace import checkpoint

ALL_BITS = 2**64 - 1

_BUCKET_KEYS = ("free", "key")


@dataclass(frozen=True)
class SegmentRing:
    """The set bits of ``bits`` split into a ring of segments, at least three of which match in a near-duplicate pair."""

    max_distance: int
    bits: int = ALL_BITS

    @property
    def size(self) -> int:
        return self.max_distance + 3

    def budget(self, length: int) -> int:
        """Return the maximum Hamming distance allowed for a chain of ``length`` segments."""
        return length * self.max_distance // self.size

    def chains(self) -> list[list[int]]:
        """Return the segment bitmasks in ring order, once for each starting segment."""
        bit_positions = [
            position for position in range(64) if self.bits >> position & 1
        ]
        masks = [
            sum(1 << int(position) for position in segment)
            for segment in np.array_split(bit_positions, self.size)
        ]
        return [masks[start:] + masks[:start] for start in range(self.size)]

    def free_masks(self) -> list[int]:
        """Return a mask of the bits that may differ for each way of allocating mismatches within a chain's budgets."""
        allocations = [
            lengths
            for lengths in combinations(range(1, self.size + 1), self.max_distance)
            if all(
                mismatches <= self.budget(length)
                for mismatches, length in enumerate(lengths, 1)
            )
        ]
        return sorted(
            {
                sum(chain[n - 1] for n in lengths)
                for chain in self.chains()
                for lengths in allocations
            }
        )

    def viable(self, xors: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the pair XORs that have a chain whose proper prefixes are all within budget."""
        is_viable = np.zeros(len(xors), bool)
        for chain in self.chains():
            candidates = np.flatnonzero(~is_viable)
            for length, prefix_mask in enumerate(accumulate(chain[:-1]), 1):
                candidates = candidates[
                    np.bitwise_count(xors[candidates] & np.uint64(prefix_mask))
                    <= self.budget(length)
                ]
            is_viable[candidates] = True
        return is_viable


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 256
) -> DataFrame:
    """Return edges with the same connected components as the graph of all pairs within ``max_distance`` bits.

    ``fingerprints`` must be materialized and have distinct values in its ``fingerprint`` column. Each bucket
    emits a spanning forest rather than all its pairs. Buckets with more than ``max_bucket_size`` members are
    split by a new ring over the bits that can still differ, which bounds task size without losing any pairs.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError("The distance must be from 0 to 8 bits.")
    ring = SegmentRing(max_distance)
    # A bucket above this limit has more free bits than a ring has segments, so splitting always makes progress.
    size_limit = max(max_bucket_size, 2**ring.size)
    members = _assign_buckets(fingerprints, _mask_array(ring))
    edges = []
    while True:
        oversized = checkpoint(
            members.groupBy(*_BUCKET_KEYS).count().filter(F.col("count") > size_limit)
        )
        masks_to_split = [
            row.free for row in oversized.select("free").distinct().collect()
        ]
        if not masks_to_split:
            return reduce(DataFrame.union, edges, _link_buckets(members, ring))
        flagged = lookup_join(
            members,
            oversized,
            dict(zip(_BUCKET_KEYS, _BUCKET_KEYS)),
            "fingerprint",
            "crowd",
        )
        edges.append(_link_buckets(flagged.filter("crowd IS NULL").drop("crowd"), ring))
        submasks = (
            F.when(
                F.col("free") == mask,
                _mask_array(SegmentRing(max_distance, mask & ALL_BITS)),
            )
            for mask in masks_to_split
        )
        members = checkpoint(
            _assign_buckets(
                flagged.filter("crowd IS NOT NULL"), F.coalesce(*submasks)
            ).distinct()
        )


def _mask_array(ring: SegmentRing) -> Column:
    signed_masks = np.array(ring.free_masks(), np.uint64).view(np.int64)
    return F.array(*(F.lit(mask).cast("long") for mask in signed_masks.tolist()))


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    """Explode to one row per fingerprint and mask of ``free`` bits, with the remaining bits as the bucket ``key``."""
    exploded = fingerprints.select("fingerprint", F.explode(masks).alias("free"))
    return exploded.withColumn(
        "key", F.col("fingerprint").bitwiseAND(F.bitwise_not("free"))
    )


def _link_buckets(members: DataFrame, ring: SegmentRing) -> DataFrame:
    partitioned = (
        members.repartition(*_BUCKET_KEYS)
        .sortWithinPartitions(*_BUCKET_KEYS)
        .select("fingerprint", *_BUCKET_KEYS)
    )
    return partitioned.mapInArrow(partial(_link_batches, ring), "one long, other long")


def _link_batches(
    ring: SegmentRing, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    carryover = np.empty((0, 3), np.int64)
    for batch in filter(len, batches):
        rows = np.vstack([carryover, np.column_stack(batch.columns)])
        bucket_ids = np.concatenate(
            [[0], np.cumsum((rows[1:, 1:] != rows[:-1, 1:]).any(axis=1))]
        )
        # Carry over the last bucket, which may continue in the next batch.
        carryover = rows[bucket_ids == bucket_ids[-1]]
        left, right = rows[:, 0][_pairs_within_buckets(bucket_ids)]
        xors = (left ^ right).view(np.uint64)
        candidates = np.flatnonzero(ring.viable(xors))
        matches = candidates[np.bitwise_count(xors[candidates]) <= ring.max_distance]
        yield pa.record_batch(
            _spanning_forest(left[matches], right[matches]), names=["one", "other"]
        )


def _pairs_within_buckets(bucket_ids: np.ndarray) -> np.ndarray:
    """Return a 2 x N array with the indices of all pairs that share a bucket."""
    pairs, left = [], np.arange(len(bucket_ids))
    for offset in count(1):
        left = left[left + offset < len(bucket_ids)]
        left = left[bucket_ids[left] == bucket_ids[left + offset]]
        pairs.append(np.stack([left, left + offset]))
        if not len(left):
            return np.hstack(pairs)


def _spanning_forest(src: np.ndarray, dst: np.ndarray) -> list[np.ndarray]:
    """Return an edge from each non-root node to its root, the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    non_root = roots != np.arange(len(nodes))
    return [nodes[non_root], nodes[roots[non_root]]]
