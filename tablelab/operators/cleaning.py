"""Deduplicate rows, parse dates, impute missing values and handle outliers."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.functions.columns import quoted
from tablelab.functions.date_formats import parse_with_formats
from tablelab.functions.numbers import clip
from tablelab.operators.distributions import is_out_of_bounds
from tablelab.operators.quantiles import column_statistics, tukey_fences
from tablelab.operators.relational import look_up_per_group
from tablelab.operators.selection import group_quantiles
from tablelab.workspace import run_concurrently

_BOUND_COLUMNS = ("lower_bound", "upper_bound")


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count in ``copies``. Nulls compare as equal."""
    return df.groupBy(*map(quoted, df.columns)).agg(F.count("*").alias("copies"))


def duplicate_report(df: DataFrame, key: str) -> DataFrame:
    """Count the exact duplicate rows for each ``key`` that occurs more than once."""
    return (
        deduplicate_with_counts(df)
        .groupBy(key)
        .agg(F.sum("copies").alias("raw_rows"), F.count("*").alias("distinct_rows"))
        .filter("raw_rows > 1")
        .withColumn("removed_rows", F.expr("raw_rows - distinct_rows"))
    )


def parse_dates(df: DataFrame, text_col: str, formats: Sequence[str]) -> DataFrame:
    """Parse ``text_col`` with the first matching format, adding ``parsed_at`` and the 1-based ``format_index``.

    Both are null if no format matches. Ambiguous dates such as 04/07/2024 are resolved by format order alone.
    """
    candidates = {
        f"_reading_{index}": parsed
        for index, parsed in enumerate(parse_with_formats(quoted(text_col), formats))
    }
    format_index = F.coalesce(
        *(
            F.when(F.isnotnull(name), index)
            for index, name in enumerate(candidates, start=1)
        )
    )
    return (
        df.withColumns(candidates)
        .withColumns(
            {"format_index": format_index, "parsed_at": F.coalesce(*candidates)}
        )
        .drop(*candidates)
    )


def fit_fill_values(
    df: DataFrame,
    *,
    median: Sequence[str] = (),
    mean: Sequence[str] = (),
    mode: Sequence[str] = (),
) -> dict[str, Any]:
    """Return the imputation value for each given column, or None if it has no non-null values.

    The median is exact and interpolated. Ties for the mode resolve to the smallest value.
    """

    def compute_medians() -> dict[str, Any]:
        return dict(
            column_statistics(df, median).select("column_name", "median").collect()
        )

    def compute_means() -> dict[str, Any]:
        return dict(zip(mean, df.select(*map(F.avg, mean)).first()))

    def compute_modes() -> dict[str, Any]:
        return dict(
            zip(
                mode,
                df.sparkSession.range(1)
                .select(*(_mode(df, name) for name in mode))
                .first(),
            )
        )

    jobs = [
        job
        for job, columns in (
            (compute_medians, median),
            (compute_means, mean),
            (compute_modes, mode),
        )
        if columns
    ]
    return {
        name: value
        for result in run_concurrently(df.sparkSession, *jobs)
        for name, value in result.items()
    }


def _mode(df: DataFrame, column: str) -> Column:
    counts_df = (
        df.select(F.col(column).alias("value")).dropna().groupBy("value").count()
    )
    return counts_df.orderBy(F.desc("count"), "value").limit(1).select("value").scalar()


def fill_missing(df: DataFrame, fill_values: Mapping[str, Any]) -> DataFrame:
    """Replace nulls with ``fill_values``. Unlike with ``fillna``, a fractional value widens an integer column."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in fill_values.items()}
    )


def _with_iqr_bounds(quartiles_df: DataFrame) -> DataFrame:
    return quartiles_df.withColumns(
        dict(zip(_BOUND_COLUMNS, tukey_fences(F.col("q1"), F.col("q3"))))
    )


def cap_outliers(df: DataFrame, value_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Clip ``value_col`` to its group's exact IQR bounds, which are added as ``lower_bound`` and ``upper_bound``."""
    quartiles = group_quantiles(df, value_col, keys, {"q1": 0.25, "q3": 0.75})
    bounds_df = _with_iqr_bounds(quartiles.table).select(*keys, *_BOUND_COLUMNS)
    return look_up_per_group(df, bounds_df, keys).withColumn(
        value_col, clip(value_col, *map(F.col, _BOUND_COLUMNS))
    )


def approx_iqr_bounds(
    df: DataFrame, value_col: str, keys: Sequence[str], accuracy: int = 500
) -> DataFrame:
    """Compute IQR bounds per group from approximate quartiles, with an exact count of the values outside them.

    The rank error of each quartile is at most about ``n / accuracy``. ``df`` is scanned twice.
    """
    values_df = df.select(*keys, F.col(value_col).cast("double").alias("value"))
    quartiles_df = (
        values_df.groupBy(*keys)
        .agg(F.percentile_approx("value", [0.25, 0.75], accuracy).alias("sketched"))
        .select(*keys, F.expr("sketched[0] AS q1"), F.expr("sketched[1] AS q3"))
    )
    return (
        look_up_per_group(values_df, _with_iqr_bounds(quartiles_df), keys)
        .groupBy(*keys)
        .agg(
            F.count("value").alias("n"),
            *(
                F.expr(f"first({name}) AS {name}")
                for name in ("q1", "q3", *_BOUND_COLUMNS)
            ),
            F.count_if(is_out_of_bounds("value", *map(F.col, _BOUND_COLUMNS))).alias(
                "n_outliers"
            ),
        )
    )
