"""Iterate over a partition's sorted Arrow batches, keeping only one or two in memory at a time."""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield each value of the integer ``key`` with its batch slices. Input must be sorted ascending by ``key``."""
    slices = (
        (int(value), batch.slice(start, length))
        for batch in batches
        for value, start, length in zip(
            *np.unique(batch[key].to_numpy(), return_index=True, return_counts=True)
        )
    )
    return (
        (value, map(itemgetter(1), group))
        for value, group in groupby(slices, key=itemgetter(0))
    )


def align_batches_to_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Re-chunk batches so that no run of equal ``key`` values spans two of them. Batches must be non-empty."""
    pending = []
    for batch in batches:
        (combined,) = (
            pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()
        )
        last_run_start = np.append(0, pc.run_end_encode(combined[key]).run_ends)[-2]
        if last_run_start:
            yield combined.slice(0, last_run_start)
        pending = [combined.slice(last_run_start)]
    yield from pending
