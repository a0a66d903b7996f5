"""Validate model inputs against the allowed numeric ranges and the categories seen in training."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablelab.functions.columns import quoted
from tablelab.functions.numbers import nan_to_null
from tablelab.ml.label_codes import CodeBook, count_categories
from tablelab.operators.cells import columns_of_type
from tablelab.workspace import checkpoint

Ranges = Mapping[str, tuple[float, float]]

REJECTION_REASONS = ("missing", "out_of_range", "unseen")


def validate_inputs(df: DataFrame, training_df: DataFrame, ranges: Ranges) -> DataFrame:
    """Add ``accepted`` and, for each of ``REJECTION_REASONS``, a sorted array of the failing column names.

    Numeric values must lie within their inclusive range. Each string column of ``training_df`` must
    exactly match a value seen in training. Null and NaN count as missing, and other columns are not
    checked. ``df`` may be a batch or streaming DataFrame.
    """
    categorical_cols = columns_of_type(training_df, StringType)
    seen_flag_cols = {
        column: f"_seen_{slot}" for slot, column in enumerate(categorical_cols)
    }
    code_book = CodeBook(
        checkpoint(
            count_categories(training_df, categorical_cols).withColumn(
                "code", F.lit(True)
            )
        )
    )
    numeric_values = {
        column: nan_to_null(F.col(quoted(column)).cast("double")) for column in ranges
    }
    values = numeric_values | {
        column: F.col(quoted(column)) for column in categorical_cols
    }
    reasons = {
        "missing": _failed_column_names(
            {column: F.isnull(value) for column, value in values.items()}
        ),
        "out_of_range": _failed_column_names(
            {
                column: ~value.between(*ranges[column])
                for column, value in numeric_values.items()
            }
        ),
        "unseen": _failed_column_names(
            {
                column: F.isnotnull(values[column]) & F.isnull(flag)
                for column, flag in seen_flag_cols.items()
            }
        ),
    }
    validated_df = (
        code_book.encode(df, categorical_cols, list(seen_flag_cols.values()))
        .withColumns(reasons)
        .drop(*seen_flag_cols.values())
    )
    return validated_df.withColumn(
        "accepted", F.size(F.concat(*REJECTION_REASONS)) == 0
    )


def _failed_column_names(conditions: Mapping[str, Column]) -> Column:
    names = (F.when(conditions[column], column) for column in sorted(conditions))
    return F.array_compact(F.array(*names).cast("array<string>"))
