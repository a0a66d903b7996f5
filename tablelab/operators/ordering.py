"""Row numbers and running totals that never sort a large group in one task.

Spark sorts each window partition in a single task. Here large groups are first range-partitioned by
the sort order; each range is processed independently and then offset by the totals of preceding ranges.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablelab.functions.columns import ColumnOrName, typed_literal
from tablelab.operators.relational import (
    broadcast_if_small,
    join_per_group,
    look_up_per_group,
)
from tablelab.session import max_rows_per_task
from tablelab.workspace import checkpoint, checkpoint_with_aggregates

Order = Sequence[ColumnOrName]

# monotonically_increasing_id stores the row index in these low bits and the partition ID in the upper bits.
_ROW_INDEX_BITS = 33

_TOP_K_SALT_BUCKETS = 256


def partition_offset(partition_id: Column, row_counts: Mapping[int, int]) -> Column:
    """Return the number of rows in the partitions before ``partition_id``, given each partition's row count."""
    counts = (row_counts.get(index, 0) for index in range(max(row_counts, default=0)))
    return F.get(
        typed_literal(list(accumulate(counts, initial=0)), "array<bigint>"),
        partition_id.cast("int"),
    )


def number_rows(
    df: DataFrame, order: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Add a global row number using one distributed sort. ``order`` should have no ties."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # Range boundaries are sampled, so checkpoint to freeze them before counting rows per partition.
    indexed_df = checkpoint(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    pid = F.shiftright(output_col, _ROW_INDEX_BITS)
    sizes = dict(indexed_df.groupBy(pid).count().collect())
    return indexed_df.withColumn(
        output_col,
        partition_offset(pid, sizes) + F.col(output_col) % 2**_ROW_INDEX_BITS + start,
    )


def add_row_numbers_asc_desc(
    df: DataFrame, value_col: str, tiebreaker: str, asc_col: str, desc_col: str
) -> DataFrame:
    """Add ascending and descending row numbers with one sort; nulls come last and ``tiebreaker`` orders ties."""
    numbered_df = number_rows(df, [F.asc_nulls_last(value_col), tiebreaker], asc_col)
    non_null_df = numbered_df.filter(F.isnotnull(value_col))
    ties_df = non_null_df.groupBy(value_col).agg(
        F.min(asc_col).alias("_first"), F.max(asc_col).alias("_last")
    )
    # Reversing the numbering would also reverse tied rows, so flip them first to preserve their order.
    flipped = F.coalesce(F.col("_first") + F.col("_last") - F.col(asc_col), asc_col)
    desc_number = F.when(F.isnull(value_col), F.col(asc_col)).otherwise(
        non_null_df.count() + 1 - flipped
    )
    joined_df = look_up_per_group(
        numbered_df, ties_df.filter("_first < _last"), [value_col]
    )
    return joined_df.withColumn(desc_col, desc_number).drop("_first", "_last")


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped, ordered ``rows``, split into ``ranges`` range partitions unless every group fits in one task."""

    rows: DataFrame
    keys: Sequence[str]
    order: Order
    ranges: int | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Order,
        max_rows: int | None = None,
    ) -> Self:
        """Build from ``df``, checkpointing and counting it first unless ``max_rows`` bounds its row count."""
        if max_rows is None:
            df, max_rows = checkpoint_with_aggregates(df, "count(*)")
        limit = max_rows_per_task(df.sparkSession)
        if keys and (
            max_rows <= limit
            or df.groupBy(*keys).count().filter(F.col("count") > limit).isEmpty()
        ):
            return cls(df, keys, order, None)
        num_ranges = max(
            math.ceil(max_rows / limit), df.sparkSession.sparkContext.defaultParallelism
        )
        partitioned_df = df.repartitionByRange(num_ranges, *keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
        return cls(checkpoint(partitioned_df), keys, order, num_ranges)

    def with_next(self, columns: Sequence[str], derived: Mapping[str, Column]) -> Self:
        """Add ``derived`` columns, which may use ``_next``: the next row's ``columns``, null on a group's last row."""
        row_struct = F.struct(*columns)
        df = self._dealt().withColumn("_next", F.lead(row_struct).over(self._piece()))
        if self.ranges:
            df = checkpoint(
                df.withColumn("_opens", F.row_number().over(self._piece()) == 1)
            )
            next_range_row = (
                F.lead(row_struct)
                .over(Window.partitionBy(*self.keys).orderBy("_range"))
                .alias("_beyond")
            )
            df = self._per_piece(
                df, df.filter("_opens").select(*self._pieces(), next_range_row)
            )
            df = df.withColumn("_next", F.coalesce("_next", "_beyond")).drop(
                "_opens", "_beyond"
            )
        return replace(self, rows=df.withColumns(derived).drop("_next"))

    def running_totals(self, measures: Sequence[str]) -> DataFrame:
        """Add ``<measure>_running`` (cumulative sum including the current row) and ``<measure>_total`` per group."""
        running = self._piece().rowsBetween(Window.unboundedPreceding, 0)
        by_group = Window.partitionBy(*self.keys)
        running_df = self._dealt().withColumns(
            {f"{name}_running": F.sum(name).over(running) for name in measures}
        )
        totals = {f"{name}_total": F.sum(name).over(by_group) for name in measures}
        if not self.ranges:
            return running_df.withColumns(totals)
        preceding = by_group.orderBy("_range").rowsBetween(
            Window.unboundedPreceding, -1
        )
        offsets = {
            f"_{name}_before": F.zeroifnull(F.sum(name).over(preceding))
            for name in measures
        }
        subtotals_df = self.rows.groupBy(*self._pieces()).agg(
            *(F.sum(name).alias(name) for name in measures)
        )
        offsets_df = subtotals_df.withColumns(offsets | totals).drop(*measures)
        adjusted = {
            f"{name}_running": F.col(f"{name}_running") + F.col(f"_{name}_before")
            for name in measures
        }
        return (
            self._per_piece(running_df, offsets_df)
            .withColumns(adjusted)
            .drop("_range", *offsets)
        )

    def _per_piece(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Join ``lookup_df`` on group and range. Each range fits in one task, so the join needs no salting."""
        return join_per_group(
            df, broadcast_if_small(checkpoint(lookup_df)), self._pieces()
        )

    def _pieces(self) -> list[str]:
        return [*self.keys, "_range"] if self.ranges else list(self.keys)

    def _piece(self) -> WindowSpec:
        return Window.partitionBy(*self._pieces()).orderBy(*self.order)

    def _dealt(self) -> DataFrame:
        return (
            self.rows.repartitionById(self.ranges, "_range")
            if self.ranges
            else self.rows
        )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    measures: Sequence[str],
    max_rows: int | None = None,
) -> DataFrame:
    """See ``OrderedGroups.running_totals``. A plain window is used only if every group fits in one task."""
    return OrderedGroups.of(df, keys, order, max_rows).running_totals(measures)


def rank_within_groups(
    df: DataFrame, keys: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by ``order``. Scales to groups of any size."""
    numbered_df = running_totals(df.withColumn("_one", F.lit(1)), keys, order, ["_one"])
    return numbered_df.select(*df.columns, F.col("_one_running").alias(output_col))


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows in ``order`` with their ``rank``; each task emits only its local top ``k``."""
    # Spark warns about an unpartitioned window, but this one runs after the limit, on at most k rows.
    rank = F.row_number().over(Window.orderBy(*order)).alias("rank")
    return df.orderBy(*order).limit(k).select(rank, "*")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with their ``rank``.

    Spark limits each task's output to ``k`` rows per group, which still adds up over many tasks. A
    first pass salted by partition ID spreads those rows, bounding the rows per group in the final pass.
    """

    def keep_top_k(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return input_df.withColumn("rank", rank).filter(F.col("rank") <= k)

    salted_df = df.withColumn("_salt", F.spark_partition_id() % _TOP_K_SALT_BUCKETS)
    return keep_top_k(keep_top_k(salted_df, *keys, "_salt").drop("_salt"), *keys)
