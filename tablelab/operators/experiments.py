"""Welch's unequal-variance t-test, for any number of experiments at once.

Each sample is first aggregated into a struct of moments. Partial aggregation runs before the shuffle,
so even a very large experiment costs no more than its scan. The aggregate also supports streaming.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablelab.functions.probability import student_t_p_value
from tablelab.workspace import checkpoint

_SIDES = ("a", "b")


def _moments_struct(
    n: Column, mean: Column, variance: Column, min_value: Column, max_value: Column
) -> Column:
    """Build the moments struct, forcing zero variance for constant samples so rounding can't appear significant."""
    is_constant = min_value == max_value
    return F.struct(
        n.alias("n"),
        F.when(is_constant, min_value).otherwise(mean).alias("mean"),
        F.when(is_constant, 0.0).otherwise(variance).alias("spread"),
        min_value.alias("lowest"),
        max_value.alias("highest"),
    )


def sample_moments(value: Column) -> Column:
    """Aggregate into a struct of ``n``, ``mean``, ``spread`` (population variance), ``lowest`` and ``highest``."""
    return _moments_struct(
        F.count(value), F.avg(value), F.var_pop(value), F.min(value), F.max(value)
    )


def _pooled_moments(side: str, center: Column, window: WindowSpec) -> Column:
    """Pool moments over ``window``, centering on ``center`` to avoid precision loss when the mean is large."""
    n = F.col(f"{side}.n")
    offset = F.col(f"{side}.mean") - center
    count = F.sum(n).over(window)
    mean_offset = F.try_divide(F.sum(n * offset).over(window), count)
    mean_square = F.try_divide(
        F.sum(n * (F.col(f"{side}.spread") + offset * offset)).over(window), count
    )
    min_value = F.min(f"{side}.lowest").over(window)
    max_value = F.max(f"{side}.highest").over(window)
    return _moments_struct(
        count,
        center + mean_offset,
        mean_square - mean_offset * mean_offset,
        min_value,
        max_value,
    )


def welch_test(moments_df: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Run Welch's t-test on columns ``a`` and ``b``, both ``sample_moments`` structs.

    Adds ``t_statistic`` (a minus b), ``degrees_of_freedom``, the two-sided ``p_value`` and ``reject_null``.
    The first three are null if either sample has fewer than two values or both are constant.
    """
    squared_std_errors = {
        f"_{side}": F.expr(f"try_divide({side}.spread, {side}.n - 1)")
        for side in _SIDES
    }
    dof_sql = "try_divide(pow(_a + _b, 2), try_divide(_a * _a, a.n - 1) + try_divide(_b * _b, b.n - 1))"
    return (
        moments_df.withColumns(squared_std_errors)
        .withColumn("t_statistic", F.expr("try_divide(a.mean - b.mean, sqrt(_a + _b))"))
        .withColumn("degrees_of_freedom", F.expr(dof_sql))
        .withColumn("p_value", student_t_p_value("t_statistic", "degrees_of_freedom"))
        .withColumn("reject_null", F.coalesce(F.col("p_value") < alpha, F.lit(False)))
        .drop(*squared_std_errors)
    )


def _winning_variant(name_a: Column | str, name_b: Column | str) -> Column:
    return F.when(
        F.col("reject_null"),
        F.when(F.expr("a.mean > b.mean"), name_a).otherwise(name_b),
    )


@dataclass(frozen=True)
class ABTest:
    """A/B test configuration: the observation table's column names and the control and treatment labels."""

    keys: Sequence[str]
    variant: str
    value: str
    control: str = "Control"
    treatment: str = "Treatment"

    def measured(self, df: DataFrame) -> DataFrame:
        """Filter to control and treatment observations with a non-null value."""
        return df.filter(
            F.col(self.variant).isin(self.control, self.treatment)
            & F.isnotnull(self.value)
        )

    def arms(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        """Compute the moments of the control arm (``a``) and treatment arm (``b``) for each experiment."""
        moments = [
            sample_moments(
                F.when(F.col(self.variant) == label, F.col(self.value))
            ).alias(side)
            for side, label in zip(_SIDES, (self.control, self.treatment))
        ]
        return df.groupBy(*self.keys, *extra_keys).agg(*moments)

    def arms_to_date(self, df: DataFrame, date_col: str) -> DataFrame:
        """Compute cumulative ``arms`` through each date; the window runs over one pre-aggregated row per day."""
        window = (
            Window.partitionBy(*self.keys)
            .orderBy(date_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        first_means = {
            f"_{side}": F.first(f"{side}.mean", ignorenulls=True).over(window)
            for side in _SIDES
        }
        pooled = {
            side: _pooled_moments(side, F.col(f"_{side}"), window) for side in _SIDES
        }
        return (
            self.arms(df, date_col)
            .withColumns(first_means)
            .withColumns(pooled)
            .drop(*first_means)
        )

    def verdicts(self, arms_df: DataFrame, alpha: float = 0.05) -> DataFrame:
        """Run Welch's t-test on each row of ``arms_df``; ``winner`` is the arm with a significantly higher mean."""
        results_df = welch_test(arms_df, alpha).withColumn(
            "winner", _winning_variant(self.control, self.treatment)
        )
        return results_df.selectExpr(
            *(name for name in arms_df.columns if name not in _SIDES),
            "a.n AS control_n",
            "b.n AS treatment_n",
            "a.mean AS control_mean",
            "b.mean AS treatment_mean",
            "t_statistic",
            "degrees_of_freedom",
            "p_value",
            "reject_null",
            "winner",
        )


def compare_segments(
    df: DataFrame,
    keys: Sequence[str],
    segment_col: str,
    value_col: str,
    alpha: float = 0.05,
) -> DataFrame:
    """Run pairwise t-tests between each group's segments, self-joining only one summary row per segment."""
    by_segment = df.dropna(subset=[*keys, segment_col, value_col]).groupBy(
        *keys, segment_col
    )
    moments_df = checkpoint(by_segment.agg(sample_moments(F.col(value_col))))
    left_df, right_df = (
        moments_df.toDF(*keys, f"segment_{side}", side) for side in _SIDES
    )
    return welch_test(
        left_df.join(right_df, list(keys)).filter("segment_a < segment_b"), alpha
    ).select(
        *keys,
        "segment_a",
        "segment_b",
        F.col("a.n").alias("n_a"),
        F.col("b.n").alias("n_b"),
        "t_statistic",
        "p_value",
        _winning_variant(F.col("segment_a"), F.col("segment_b")).alias(
            "higher_segment"
        ),
    )
