"""Summary statistics for histograms, box plots and correlation heat maps."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.functions.columns import ColumnOrName, array_lookup, as_column, quoted
from tablelab.operators.quantiles import tukey_fences
from tablelab.operators.relational import look_up_per_group
from tablelab.operators.selection import MOMENTS, RANGE, group_quantiles

# Absorbs floating-point error: a value this close to a bin edge or outlier bound is treated as equal to it.
BOUND_TOLERANCE = 1e-9


def is_out_of_bounds(value: ColumnOrName, lower: Column, upper: Column) -> Column:
    """Check whether a value lies outside the bounds by more than ``BOUND_TOLERANCE``."""
    value = as_column(value)
    return (value < lower - BOUND_TOLERANCE) | (value > upper + BOUND_TOLERANCE)


def histogram(
    df: DataFrame,
    value: str,
    bins: int,
    keys: Sequence[str] = (),
    overlay: Sequence[str] = (),
) -> DataFrame:
    """Compute the count ``n`` and probability ``density`` of equal-width bins, including empty ones.

    Each ``keys`` group has its own range, shared by its ``overlay`` subgroups. The last bin includes
    the maximum. A constant group has a single zero-width bin with a null density.
    """
    if bins < 1:
        raise ValueError("A histogram needs at least one bin.")
    values_df = df.filter(F.isnotnull(value)).select(
        *keys, *overlay, F.col(value).cast("double").alias("_x")
    )
    ranges_df = values_df.groupBy(*keys).agg(
        F.expr("min(_x) AS _low"), F.expr(f"(max(_x) - min(_x)) / {bins} AS _width")
    )
    bin_expr = f"least(floor(coalesce(try_divide(_x - _low, _width), 0) + {BOUND_TOLERANCE}), {bins - 1})"
    group_cols = [*keys, *overlay, "_low", "_width"]
    bin_counts_df = (
        look_up_per_group(values_df, ranges_df, keys)
        .groupBy(*group_cols, F.expr(f"int({bin_expr}) AS bin"))
        .agg(F.count("*").alias("n"))
    )
    return (
        bin_counts_df.groupBy(*group_cols)
        .agg(
            F.expr("map_from_entries(collect_list(struct(bin, n))) AS _counts"),
            F.expr("sum(n) AS _size"),
        )
        .withColumn(
            "bin", F.expr(f"explode(sequence(0, if(_width > 0, {bins - 1}, 0)))")
        )
        .withColumn("n", F.expr("coalesce(try_element_at(_counts, bin), 0)"))
        .select(
            *keys,
            *overlay,
            "bin",
            F.expr("_low + bin * _width AS lower_edge"),
            F.expr("_low + (bin + 1) * _width AS upper_edge"),
            "n",
            F.expr("try_divide(n, _size * _width) AS density"),
        )
    )


def box_stats(df: DataFrame, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the count, mean, standard deviation, range, exact quartiles, whiskers and outlier count per group.

    Whiskers are the most extreme values within 1.5 IQR of the box. Groups with only nulls are omitted.
    """
    values_df = df.filter(F.isnotnull(value)).select(
        *keys, F.col(value).cast("double").alias("value")
    )
    stat_cols = ["n", "mean", "std", "min_value", "q1", "median", "q3", "max_value"]
    return (
        group_quantiles(values_df, "value", keys, also=MOMENTS | RANGE)
        .beside(values_df)
        .withColumn(
            "outlier",
            is_out_of_bounds("value", *tukey_fences(F.col("q1"), F.col("q3"))),
        )
        .groupBy(*keys)
        .agg(
            *(F.expr(f"first({name}) AS {name}") for name in stat_cols),
            F.expr("min(value) FILTER (WHERE NOT outlier) AS lower_whisker"),
            F.expr("max(value) FILTER (WHERE NOT outlier) AS upper_whisker"),
            F.expr("count_if(outlier) AS n_outliers"),
        )
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered pair of columns, over the ``n`` rows where both are non-null.

    ``r`` is null for fewer than two rows or a constant column, where Spark's ``corr`` would raise.
    """
    value_exprs = [f"double({quoted(name)})" for name in columns]

    def build_pair_stats_expr(a: int, b: int) -> str:
        x = f"nvl2({value_exprs[b]}, {value_exprs[a]}, NULL)"
        y = f"nvl2({value_exprs[a]}, {value_exprs[b]}, NULL)"
        corr_expr = (
            "1D"
            if a == b
            else f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
        )
        has_variance_expr = f"min({x}) < max({x}) AND min({y}) < max({y})"
        return f"struct({a} AS a, {b} AS b, count({x}) AS n, {has_variance_expr} AS varies, {corr_expr} AS ratio)"

    pair_exprs = ", ".join(
        build_pair_stats_expr(a, b)
        for a, b in combinations_with_replacement(range(len(columns)), 2)
    )
    upper_triangle_df = df.selectExpr(f"array({pair_exprs}) AS pairs").selectExpr(
        "inline(pairs)"
    )
    return upper_triangle_df.withColumn(
        "first", F.expr("explode(array_distinct(array(a, b)))")
    ).select(
        array_lookup(columns, "first").alias("column_a"),
        array_lookup(columns, F.expr("a + b - first")).alias("column_b"),
        "n",
        F.expr("CASE WHEN varies THEN greatest(-1, least(1, ratio)) END AS r"),
    )
