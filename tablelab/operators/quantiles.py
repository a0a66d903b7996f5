"""Exact order statistics from frequency tables.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. Here the data is
aggregated in one scan into a frequency table, and quantiles are computed from its cumulative counts.
For whole columns, an approximate quantile sketch first brackets each quantile, which keeps most values
out of that table; ``selection`` does the same for any number of groups.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self, TypeVar

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablelab.functions.columns import ColumnOrName, as_column, typed_literal, quoted
from tablelab.operators.cells import UnpivotedCells
from tablelab.operators.ordering import running_totals
from tablelab.workspace import checkpoint_with_aggregates

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

Number = TypeVar("Number", Column, float)

# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY. Brackets extend three times that on each
# side, which also covers both interpolation neighbours once a column has at least SKETCH_ACCURACY values.
SKETCH_ACCURACY = 2000
BRACKET_MARGIN = 3 / SKETCH_ACCURACY
_MOMENTS_SCHEMA = "n bigint, n_missing bigint, mean double, std double, min_value double, max_value double"

_IS_CONSTANT = "min(value) = max(value)"
_VARIANCE = "sum(n * deviation * deviation) / (sum(present) - 1)"
_STATISTICS = {
    "n": "sum(present)",
    "n_missing": "sum(n - present)",
    "mean": f"if({_IS_CONSTANT}, min(value), try_divide(sum(mass), sum(present)))",
    "std": f"CASE WHEN sum(present) > 1 THEN if({_IS_CONSTANT}, 0, sqrt({_VARIANCE})) END",
    "min_value": "min(value)",
    "max_value": "max(value)",
    "mode_value": "min_by(value, struct(-present, value))",
}


@dataclass(frozen=True)
class FrequencyTable:
    """Value counts per group: ``table`` holds ``keys``, ``value`` and the count ``n``, in at most ``size`` rows."""

    table: DataFrame
    keys: Sequence[str]
    size: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], value: ColumnOrName = "value"
    ) -> Self:
        """Count each group's values, including nulls, and checkpoint the counts."""
        counts_df, row_count = checkpoint_with_aggregates(
            _count_by_value(df, keys, value, F.count("*")), "count(*)"
        )
        return cls(counts_df, keys, row_count)

    def after(self, value_expr: Column) -> Self:
        """Return the frequency table after applying ``value_expr``, an expression over ``value``."""
        return replace(
            self, table=_count_by_value(self.table, self.keys, value_expr, F.sum("n"))
        )

    def summary(self, quantiles: Mapping[str, float] = QUARTILES) -> DataFrame:
        """Compute summary statistics per group. Statistics that the caller does not select are not computed.

        Returns ``n``, ``n_missing``, ``mean``, the sample standard deviation ``std``, ``min_value``,
        ``max_value``, ``mode_value`` (the smallest on ties) and one column per entry of
        ``quantiles``, interpolated linearly.
        """
        weighted_df = self.table.selectExpr(
            "*", "if(value IS NULL, 0, n) AS present", "coalesce(value * n, 0) AS mass"
        )
        cumulative_df = running_totals(
            weighted_df, self.keys, ["value"], ["present", "mass"], self.size
        )
        statistics = {
            **_STATISTICS,
            **{name: _quantile_sql(prob) for name, prob in quantiles.items()},
        }
        return (
            cumulative_df.withColumn(
                "deviation", F.expr("value - try_divide(mass_total, present_total)")
            )
            .groupBy(*self.keys)
            .agg(
                *(
                    F.expr(f"{sql} AS {quoted(name)}")
                    for name, sql in statistics.items()
                )
            )
        )


def _count_by_value(
    df: DataFrame, keys: Sequence[str], value: ColumnOrName, count_expr: Column
) -> DataFrame:
    return df.groupBy(*keys, as_column(value).cast("double").alias("value")).agg(
        count_expr.alias("n")
    )


def bracket_shares(probability: float) -> tuple[float, float]:
    """Return the lower and upper probabilities at which to query a sketch to bracket a quantile."""
    return max(_validate_probability(probability) - BRACKET_MARGIN, 0.0), min(
        probability + BRACKET_MARGIN, 1.0
    )


def _validate_probability(probability: float) -> float:
    if not 0 <= probability <= 1:
        raise ValueError(
            f"A quantile needs a probability from 0 to 1, not {probability}."
        )
    return float(probability)


def _quantile_sql(probability: float) -> str:
    position = f"{_validate_probability(probability)!r}D * (present_total - 1)"
    lower = f"min(value) FILTER (WHERE present_running > floor({position}))"
    upper = f"min(value) FILTER (WHERE present_running > ceil({position}))"
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"


def describe_cells(
    cells: UnpivotedCells, quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute ``FrequencyTable.summary`` without the mode, returning one row per column even for an empty table."""
    sketches = sketch_columns(cells, list(quantiles.values()))
    sum_exprs = (f"sum(if(slot = {sketch.slot}, squares, 0))" for sketch in sketches)
    counts_df, size, *sums_sq = checkpoint_with_aggregates(
        bracketed_counts(cells, sketches), "count(*)", *sum_exprs
    )
    stddevs = [
        math.sqrt(sum_sq / (sketch.n - 1)) if sketch.n > 1 else None
        for sketch, sum_sq in zip(sketches, sums_sq)
    ]
    moments = [
        sketch.asDict() | {"std": stddev} for sketch, stddev in zip(sketches, stddevs)
    ]
    summary_df = FrequencyTable(counts_df.drop("squares"), ["slot"], size).summary(
        quantiles
    )
    stats_df = summary_df.withColumn(
        "_moments",
        F.get(typed_literal(moments, f"array<struct<{_MOMENTS_SCHEMA}>>"), "slot"),
    )
    return cells.name(stats_df.select("slot", "_moments.*", *map(quoted, quantiles)))


def sketch_columns(cells: UnpivotedCells, probabilities: Sequence[float]) -> list[Row]:
    """Collect each slot's counts, mean, min, max and bracket ``edges`` (lower then upper for each quantile)."""
    edge_probs = [
        edge_prob
        for probability in sorted(probabilities)
        for edge_prob in bracket_shares(probability)
    ]
    full_range = F.flatten(
        F.array_repeat(F.array(F.min("value"), F.max("value")), len(probabilities))
    )
    edges = F.when(
        F.count("value") > SKETCH_ACCURACY,
        F.percentile_approx("value", edge_probs, SKETCH_ACCURACY),
    ).otherwise(full_range)
    sketches_df = (
        cells.padded()
        .groupBy("slot")
        .agg(
            F.expr("count(value) AS n"),
            F.expr("count(*) - count(value) - 1 AS n_missing"),
            F.expr(f"if({_IS_CONSTANT}, min(value), avg(value)) AS mean"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            edges.alias("edges"),
        )
    )
    return sorted(sketches_df.collect())


def bracketed_counts(cells: UnpivotedCells, sketches: Sequence[Row]) -> DataFrame:
    """Count values after clamping those outside the brackets to a bracket edge, which preserves their order.

    ``squares`` is the sum of squared deviations of the original values from their mean.
    """
    cells_df = cells.padded().withColumns(
        {
            "edges": F.get(
                typed_literal(
                    [sketch.edges for sketch in sketches], "array<array<double>>"
                ),
                "slot",
            ),
            "mean": F.get(
                typed_literal([sketch.mean for sketch in sketches], "array<double>"),
                "slot",
            ),
        }
    )
    lower_indices = range(
        0, max((len(sketch.edges) for sketch in sketches), default=1), 2
    )
    clamp_sql = ", ".join(
        f"if(value >= edges[{i}], least(value, edges[{i + 1}]), NULL)"
        for i in lower_indices
    )
    squared_df = cells_df.withColumn(
        "square", F.expr("(value - mean) * (value - mean)")
    )
    by_value = squared_df.groupBy(
        "slot",
        F.expr(f"if(value IS NULL, NULL, greatest(edges[0], {clamp_sql})) AS value"),
    )
    return by_value.agg(F.count("*").alias("n"), F.sum("square").alias("squares"))


def column_statistics(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Run ``describe_cells`` on the given columns, returning one row per ``column_name``."""
    return describe_cells(UnpivotedCells.of_columns(df, columns), quantiles)


def column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``mode_value`` (the smallest on ties) for each ``column_name`` that has non-null values."""
    cells = UnpivotedCells.of_columns(df, columns)
    counts_df = cells.rows.dropna().groupBy("slot", "value").count()
    return cells.name(
        counts_df.groupBy("slot").agg(
            F.expr("min_by(value, struct(-count, value)) AS mode_value")
        )
    )


def quantile(df: DataFrame, column: str, probability: float) -> float | None:
    """Return an exact quantile of ``column``, or None if it has no non-null values."""
    return (
        column_statistics(df, [column], {"cut": probability})
        .select("cut")
        .collect()[0]
        .cut
    )


def tukey_fences(q1: Number, q3: Number) -> tuple[Number, Number]:
    """Return the outlier bounds, 1.5 interquartile ranges below ``q1`` and above ``q3``."""
    margin = (q3 - q1) * 1.5
    return q1 - margin, q3 + margin
