"""Deduplicate a stream by key, no matter how late or how often a row is redelivered."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Return one row per ``key``, a non-null integer column. Rows sharing a key must be exact duplicates.

    Duplicates can arrive at any time, so there is no watermark and the state store retains every key.
    """
    return drop_local_duplicates(df, key).dropDuplicates([key])


def drop_local_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Within each task, drop rows whose key was already seen in the current or previous Arrow batch.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so a hot key would
    overload one task. After this step, each task emits a hot key roughly once. Spark has no streaming
    operator for task-local deduplication, so only the key column is passed to NumPy to do it.
    """

    @F.arrow_udf("boolean")
    def is_first_occurrence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_keys = np.empty(0, np.int64)
        for batch in batches:
            keys, first_indices = np.unique(batch.to_numpy(), return_index=True)
            keep_mask = np.zeros(len(batch), bool)
            keep_mask[first_indices] = ~np.isin(keys, previous_keys, assume_unique=True)
            yield pa.array(keep_mask)
            previous_keys = keys

    return df.filter(is_first_occurrence.asNondeterministic()(key))
