"""Approximate column profiling with fixed-size sketches, for tables too large to shuffle.

Each task produces one sketch per column. The sketches are merged in two stages, because merging
them in a single task per column would take hours on a very large table.
"""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tablelab.functions.columns import typed_literal
from tablelab.operators.cells import UnpivotedCells
from tablelab.operators.profile import Tables
from tablelab.operators.quantiles import QUARTILES

_SKETCH_PARTITIONS = 256
_DISTINCT_BITS = 15


def _group_by_column_and_partition(cells: UnpivotedCells) -> GroupedData:
    return (
        cells.padded()
        .withColumn("part", F.spark_partition_id() % _SKETCH_PARTITIONS)
        .groupBy("slot", "part")
    )


def approx_describe_numeric(tables: Tables, accuracy: int = 3000) -> DataFrame:
    """Compute the exact count, min and max and the approximate quartiles of every numeric column.

    Each partition of a column is summarized by ``accuracy`` evenly spaced, equally weighted quantiles,
    and the quartiles are computed from the merged summaries. The rank error is at most ``1.5 * n / accuracy``.
    """
    cells = UnpivotedCells.of_tables(tables, NumericType, "double")
    percentiles = typed_literal(
        [(step + 0.5) / accuracy for step in range(accuracy)], "array<double>"
    )
    cumulative_window = (
        Window.partitionBy("slot")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    quartiles = (
        F.expr(f"min(value) FILTER (WHERE rank >= {probability}D * n) AS {name}")
        for name, probability in QUARTILES.items()
    )
    summary_df = (
        _group_by_column_and_partition(cells)
        .agg(
            F.expr("count(value) AS size"),
            F.expr("min(value) AS lowest"),
            F.expr("max(value) AS highest"),
            F.percentile_approx("value", percentiles, accuracy).alias("spread"),
        )
        .withColumn("n", F.sum("size").over(Window.partitionBy("slot")))
        .withColumn("value", F.explode_outer("spread"))
        .withColumn("rank", F.sum("size").over(cumulative_window) / accuracy)
        .groupBy("slot", "n")
        .agg(
            F.min("lowest").alias("min_value"),
            *quartiles,
            F.max("highest").alias("max_value"),
        )
    )
    return cells.name(summary_df)


def approx_describe_categorical(
    tables: Tables, max_tracked_values: int = 10_000
) -> DataFrame:
    """Compute the exact count, approximate distinct count and approximate mode of every string column.

    The distinct count is accurate to about 1%, and the top frequency to about ``3 * n / max_tracked_values``.
    If no value's frequency exceeds that error bound, the minimum value is returned with a count of 1.
    """
    cells = UnpivotedCells.of_tables(tables, StringType, "string")
    non_null_filter = "FILTER (WHERE value IS NOT NULL)"
    summary_df = (
        _group_by_column_and_partition(cells)
        .agg(
            F.expr("count(value) AS n"),
            F.expr("min(value) AS lowest"),
            # Hash the values first because the HLL sketch ignores empty strings.
            F.expr(
                f"hll_sketch_agg(xxhash64(value), {_DISTINCT_BITS}) {non_null_filter} AS seen"
            ),
            F.expr(
                f"approx_top_k_accumulate(value, {max_tracked_values}) {non_null_filter} AS frequent"
            ),
        )
        .groupBy("slot")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("min(lowest) AS lowest"),
            F.expr("hll_union_agg(seen) AS seen"),
            F.expr(f"approx_top_k_combine(frequent, {max_tracked_values}) AS frequent"),
        )
        .withColumn("top", F.expr("get(approx_top_k_estimate(frequent, 1), 0)"))
        .selectExpr(
            "slot",
            "n",
            "least(hll_sketch_estimate(seen), n) AS n_distinct",
            "coalesce(top.item, lowest) AS top_value",
            "if(n > 0, coalesce(top.count, 1), NULL) AS top_count",
        )
    )
    return cells.name(summary_df)
