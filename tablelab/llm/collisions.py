"""Count signature collisions per tile (a bounded chunk of a posting list) using NumPy on the executors."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

CANDIDATE_PAIR_SCHEMA = "group long, node long, other long, preference long"

_PAIRS_PER_CHUNK = 2**16
_WORDS_PER_CHUNK = 2**18
_ROWS_PER_BATCH = 10_000


class SkipMerger:
    """Determines which pairs of signatures collide in at least ``threshold`` coordinates.

    As in DivideSkip (Li, Lu and Lu, 2008), each coordinate's longest posting list is only probed, using one
    bit per document, rather than merged. That resolves most pairs; the short lists are merged for the rest.
    """

    def __init__(self, signatures: np.ndarray, threshold: int):
        self.marks = signatures
        self.threshold = threshold
        self.coordinates = signatures.shape[1]
        list_ids = signatures + 256 * np.arange(self.coordinates)
        modes = (
            np.bincount(list_ids.ravel(), minlength=256 * self.coordinates)
            .reshape(-1, 256)
            .argmax(axis=1)
        )
        self.in_longest = (
            np.packbits(signatures == modes, axis=1).view(np.uint64).T.copy()
        )

    def reach_threshold(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        matches, mismatches = np.zeros((2, len(left)), np.uint16)
        for bits in self.in_longest:
            left_bits, right_bits = bits[left], bits[right]
            matches += np.bitwise_count(left_bits & right_bits)
            mismatches += np.bitwise_count(left_bits ^ right_bits)
        unresolved = np.flatnonzero(
            (matches < self.threshold)
            & (mismatches <= self.coordinates - self.threshold)
        )
        matches[unresolved] = np.count_nonzero(
            self.marks[left[unresolved]] == self.marks[right[unresolved]], axis=1
        )
        return matches >= self.threshold


class ParityBitmaps:
    """Variable-width parity bitmaps, XOR-folded on demand to the width of a shorter bitmap."""

    def __init__(self, serialized_bitmaps: list[bytes]):
        self.words = [np.frombuffer(bitmap, np.uint64) for bitmap in serialized_bitmaps]
        self.widths = np.array([len(words) for words in self.words])
        self.folds = {}

    def least_differences(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a lower bound on the symmetric difference size of each pair of shingle sets."""
        lower_bounds = np.zeros(len(left), np.int64)
        widths = np.minimum(self.widths[left], self.widths[right])
        for width in np.flatnonzero(np.bincount(widths)):
            folded = self._folded(width)
            pair_indices = np.flatnonzero(widths == width)
            for start in range(0, len(pair_indices), _WORDS_PER_CHUNK // width):
                chunk = pair_indices[start : start + _WORDS_PER_CHUNK // width]
                lower_bounds[chunk] = np.bitwise_count(
                    folded[left[chunk]] ^ folded[right[chunk]]
                ).sum(axis=1)
        return lower_bounds

    def _folded(self, width: int) -> np.ndarray:
        if width not in self.folds:
            self.folds[width] = np.zeros((len(self.words), width), np.uint64)
            for row in np.flatnonzero(self.widths >= width):
                self.folds[width][row] = np.bitwise_xor.reduce(
                    self.words[row].reshape(-1, width)
                )
        return self.folds[width]


@dataclass(frozen=True)
class CandidateMatcher:
    """Generates cross-group candidate pairs that collide at least ``threshold`` times and may reach ``similarity``.

    Each pair is emitted by the group ordered later in the tile, and each group emits at most its top ``limit`` pairs.
    """

    similarity: Fraction
    threshold: int
    limit: int

    def propose(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches matching ``CANDIDATE_PAIR_SCHEMA``. Input rows must be sorted by ``tile``."""
        buffer, row_count = [], 0
        for _, tile_batches in groupby(_split_by_tile(batches), key=itemgetter(0)):
            buffer.append(
                self._within(
                    pa.Table.from_batches([batch for _, batch in tile_batches])
                )
            )
            row_count += buffer[-1].shape[1]
            if row_count >= _ROWS_PER_BATCH or len(buffer) >= _ROWS_PER_BATCH:
                yield _to_record_batch(buffer)
                buffer, row_count = [], 0
        if buffer:
            yield _to_record_batch(buffer)

    def _within(self, tile: pa.Table) -> np.ndarray:
        groups, nodes, sizes, typicality = (
            tile[name].to_numpy() for name in ("group", "node", "n_shingles", "typical")
        )
        signatures = np.frombuffer(
            b"".join(tile["marks"].to_pylist()), np.uint8
        ).reshape(len(tile), -1)
        merger = SkipMerger(signatures, self.threshold)
        bitmaps = ParityBitmaps(tile["bitmap"].to_pylist())
        # Order the largest group first, so its many members emit no pairs and other groups prefer linking to it.
        _, group_indices, group_sizes = np.unique(
            groups, return_inverse=True, return_counts=True
        )
        precedence = np.where(
            groups
            == groups[np.lexsort((-nodes, typicality, group_sizes[group_indices]))[-1]],
            -1,
            groups,
        )
        probe_rows = np.flatnonzero(precedence >= 0)
        top_pairs = np.empty((4, 0), np.int64)
        for chunk in np.array_split(
            probe_rows, len(probe_rows) * len(tile) // _PAIRS_PER_CHUNK + 1
        ):
            left, right = np.nonzero(precedence[chunk, np.newaxis] > precedence)
            left = chunk[left]
            mask = self._within_reach(
                sizes[left] + sizes[right], abs(sizes[left] - sizes[right])
            )
            left, right = left[mask], right[mask]
            mask = merger.reach_threshold(left, right)
            left, right = left[mask], right[mask]
            mask = self._within_reach(
                sizes[left] + sizes[right], bitmaps.least_differences(left, right)
            )
            left, right = left[mask], right[mask]
            top_pairs = self._preferred(
                np.hstack(
                    [
                        top_pairs,
                        [groups[left], nodes[left], nodes[right], precedence[right]],
                    ]
                )
            )
        return top_pairs

    def _within_reach(
        self, size_sums: np.ndarray, difference_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether pairs of sets with these symmetric difference sizes meet the Jaccard threshold."""
        numerator, denominator = self.similarity.as_integer_ratio()
        return difference_sizes * (denominator + numerator) <= size_sums * (
            denominator - numerator
        )

    def _preferred(self, pairs: np.ndarray) -> np.ndarray:
        pairs = pairs[:, np.lexsort((pairs[3], pairs[0]))]
        return pairs[
            :,
            np.arange(pairs.shape[1]) - np.searchsorted(pairs[0], pairs[0])
            < self.limit,
        ]


def _split_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for tile_id, start, length in zip(
            *np.unique(batch["tile"].to_numpy(), return_index=True, return_counts=True)
        ):
            yield tile_id, batch.slice(start, length)


def _to_record_batch(pair_arrays: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.hstack(pair_arrays)), names=["group", "node", "other", "preference"]
    )
