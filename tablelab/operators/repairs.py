"""Chained numeric repairs (imputation and clipping), each fitted on the output of the previous step.

Fitting a chain naively would scan the table once per step. Every repair maps equal inputs to equal
outputs, so the chain is fitted on a frequency table and the source table is scanned only once.
High-cardinality columns such as amounts, with more distinct values than one task can sort, are never
ranked: their quartiles are computed from the rows with a selection algorithm.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablelab.functions.columns import conditional_update
from tablelab.functions.numbers import clip
from tablelab.operators.cells import UnpivotedCells
from tablelab.operators.quantiles import FrequencyTable, tukey_fences
from tablelab.operators.selection import MOMENTS, RANGE, VALUE, group_quantiles
from tablelab.session import max_rows_per_task

# A repair takes a column and that column's row of ``FrequencyTable.summary``.
Repair = Callable[[Column, Row], Column]


def impute_median(value: Column, statistics: Row) -> Column:
    """Fill nulls with the interpolated median."""
    return F.coalesce(value, F.lit(statistics.median))


def impute_mean(value: Column, statistics: Row) -> Column:
    """Fill nulls with the mean."""
    return F.coalesce(value, F.lit(statistics.mean))


def impute_mode(value: Column, statistics: Row) -> Column:
    """Fill nulls with the mode, breaking ties by smallest value."""
    return F.coalesce(value, F.lit(statistics.mode_value))


def clamp_to_fences(value: Column, statistics: Row) -> Column:
    """Clip outliers to the Tukey fences, 1.5 * IQR beyond the quartiles."""
    return clip(value, *tukey_fences(statistics.q1, statistics.q3))


def clip_lower(lower_bound: float) -> Repair:
    """Return a repair that clips values to a minimum of ``lower_bound``."""
    return lambda value, _: clip(value, lower=lower_bound)


def impute_median_above(threshold: float) -> Repair:
    """Return a repair that replaces values above ``threshold`` with the median."""
    return lambda value, statistics: conditional_update(
        value, (value > threshold, statistics.median)
    )


def impute_median_below(threshold: float) -> Repair:
    """Return a repair that replaces values below ``threshold`` with the median."""
    return lambda value, statistics: conditional_update(
        value, (value < threshold, statistics.median)
    )


def combine(*repairs: Repair) -> Repair:
    """Combine several repairs into one step; all use the statistics computed before that step."""
    return lambda value, statistics: _apply_repairs(
        value, repairs, [statistics] * len(repairs)
    )


def _apply_repairs(
    value: Column, repairs: Sequence[Repair], statistics: Sequence[Row]
) -> Column:
    for repair, step_stats in zip(repairs, statistics):
        value = repair(value, step_stats)
    return value


@dataclass(frozen=True)
class FittedRepairs:
    """A chain of repairs per column, with the statistics fitted for each step."""

    recipe: Mapping[str, Sequence[Repair]]
    statistics: Mapping[str, Sequence[Row]]

    def statistic(self, column: str, step: int, name: str) -> Column:
        """Return a statistic of ``column`` computed before the zero-based ``step``, or null if the column has no values."""
        column_stats = self.statistics[column]
        return F.lit(column_stats[step][name] if column_stats else None).cast("double")

    def after(self, column: str, steps: int | None = None) -> Column:
        """Return the column with its first ``steps`` repairs applied, or all of them by default."""
        return _apply_repairs(
            F.col(column), self.recipe[column][:steps], self.statistics[column]
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply the repairs to the original table or to new data, using the fitted statistics."""
        return df.withColumns({column: self.after(column) for column in self.recipe})


def fit_repairs(df: DataFrame, recipe: Mapping[str, Sequence[Repair]]) -> FittedRepairs:
    """Fit the statistics for every step of ``recipe``. All-null columns are left unchanged."""
    columns = list(recipe)
    base_counts = FrequencyTable.of(
        UnpivotedCells.of_columns(df, columns).rows, ["slot"]
    )
    high_cardinality = _high_cardinality_slots(base_counts)
    statistics = {column: [] for column in columns}
    for step in range(max(map(len, recipe.values()))):
        active_columns = {
            slot: name for slot, name in enumerate(columns) if len(recipe[name]) > step
        }
        repair_exprs = {
            slot: _apply_repairs(F.col("value"), recipe[name], statistics[name])
            for slot, name in active_columns.items()
        }
        repaired = conditional_update(
            F.col("value"),
            *((F.col("slot") == slot, expr) for slot, expr in repair_exprs.items()),
        )

        def get_repaired_counts(*slots: int) -> FrequencyTable:
            counts = replace(
                base_counts,
                table=base_counts.table.filter(F.col("slot").isin(list(slots))),
            )
            return counts.after(repaired) if step else counts

        low_cardinality = sorted(active_columns.keys() - high_cardinality)
        summaries = (
            [get_repaired_counts(*low_cardinality).summary()] if low_cardinality else []
        )
        for slot in active_columns.keys() & high_cardinality:
            values = UnpivotedCells.of_columns(df, [active_columns[slot]]).rows.select(
                repair_exprs[slot].alias("value")
            )
            summaries.append(
                _summarize_by_selection(values, get_repaired_counts(slot)).withColumn(
                    "slot", F.lit(slot)
                )
            )
        for summary in summaries:
            for row in summary.filter("n > 0").collect():
                statistics[active_columns[row.slot]].append(row)
    return FittedRepairs(recipe, statistics)


def _high_cardinality_slots(counts: FrequencyTable) -> set[int]:
    """Return the slots (column indices) with more distinct values than one task can sort."""
    limit = max_rows_per_task(counts.table.sparkSession)
    if counts.size <= limit:
        return set()
    return {
        slot
        for slot, n_distinct in counts.table.groupBy("slot").count().collect()
        if n_distinct > limit
    }


def _summarize_by_selection(values: DataFrame, counts: FrequencyTable) -> DataFrame:
    """Compute ``counts.summary`` for one column without sorting; ``values`` holds the rows behind ``counts``."""
    aggregates = {"n_missing": f"count_if({VALUE} IS NULL)", **MOMENTS, **RANGE}
    mode = counts.table.dropna().selectExpr("min_by(value, struct(-n, value))")
    return group_quantiles(values, "value", also=aggregates).table.withColumn(
        "mode_value", mode.scalar()
    )
