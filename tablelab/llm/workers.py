"""Helpers for running Python UDFs in Spark tasks with bounded memory."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tablelab.functions.columns import ColumnOrName
from tablelab.llm.text import text_or_empty

MAX_TOKENIZER_BYTES = 64 * 2**20

# Maximum number of values materialized as Python objects at a time.
UDF_BATCH_SIZE = 256


def per_value(
    function: Callable[[Any], Any], result_type: str, value: Column
) -> Column:
    """Apply ``function`` to each value of a column using a batched Arrow UDF."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), UDF_BATCH_SIZE):
                yield pa.array(
                    [
                        function(x)
                        for x in batch.slice(start, UDF_BATCH_SIZE).to_pylist()
                    ],
                    arrow_type,
                )

    return F.arrow_udf(apply, spark_type)(value)


def to_valid_utf8(text: ColumnOrName) -> Column:
    """Sanitize text for Python UDFs: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(text))


def apply_text_udf(
    function: Callable[[str], Any], result_type: str, text: ColumnOrName
) -> Column:
    return per_value(function, result_type, to_valid_utf8(text))


def broadcast_worker_singleton(
    spark: SparkSession, data: Any, build: Callable[[Any], Any]
) -> Callable[[], Any]:
    """Broadcast ``data`` and return a getter that lazily computes ``build(data)`` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_instance() -> Any:
        # Python workers cache broadcast values across tasks.
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["data"])
        return cache["built"]

    return get_instance


def read_tokenizer_file(path: str | os.PathLike) -> bytes:
    """Read a tokenizer file, which only needs to exist on the driver."""
    if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"{path} has over {MAX_TOKENIZER_BYTES} bytes, too many to send to every executor."
        )
    return Path(path).read_bytes()


class BoundedCache(dict):
    """Memoizes ``compute`` by key. Long keys are not cached, and the cache is cleared when it is full."""

    LONGEST_KEY = 40

    def __init__(self, compute: Callable[[Any], Any], capacity: int):
        self.compute, self.capacity = compute, capacity

    def __missing__(self, key: Any) -> Any:
        value = self.compute(key)
        self.remember(key, value)
        return value

    def remember(self, key: Any, value: Any) -> None:
        if len(key) <= self.LONGEST_KEY:
            if len(self) >= self.capacity:
                self.clear()
            self[key] = value
