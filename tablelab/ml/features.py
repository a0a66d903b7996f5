"""Encode columns as a fixed-length feature vector: numeric features followed by one-hot indicators.

Categories are stored in a lookup table that is joined to the input. Each row holds only the indices of
its active indicators, so row size does not grow with cardinality. Feature names derived from data are
never used as column names, because they may contain dots or differ only in case.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.functions.columns import typed_literal
from tablelab.ml.label_codes import CodeBook, count_categories
from tablelab.operators.cells import UnpivotedCells
from tablelab.operators.ordering import number_rows
from tablelab.operators.quantiles import column_statistics
from tablelab.operators.relational import plan_dimension_join, create_small_table
from tablelab.sources.outputs import OutputFolder
from tablelab.workspace import run_concurrently

CATEGORIES = "model_categories"


def feature_matrix(features: pa.ListArray) -> np.ndarray:
    """Return a zero-copy matrix view of a batch of equal-length arrays."""
    flat_values = features.flatten().to_numpy()
    return flat_values.reshape(len(features), len(flat_values) // len(features))


@dataclass(frozen=True)
class Scaling:
    """Scaling for a numeric feature: impute nulls with ``fill``, subtract ``mean`` and divide by ``deviation``."""

    column: str
    fill: float | None = None
    mean: float = 0.0
    deviation: float = 1.0

    @property
    def name(self) -> str:
        return self.column

    def expression(self) -> Column:
        return (F.coalesce(self.column, F.lit(self.fill)) - self.mean) / self.deviation


@dataclass(frozen=True)
class FeatureEncoder:
    """A fitted encoder that always produces the same ``width`` features, even for unseen categories.

    ``categories`` has one row per indicator: ``slot`` (its column's index in ``categorical``), the category
    ``value``, its training count ``n``, its name ``feature`` and its index ``feature_no``.
    ``indicators`` holds the number of indicators per slot.
    """

    scalings: Sequence[Scaling]
    categorical: Sequence[str]
    indicators: Sequence[int]
    categories: DataFrame

    @property
    def width(self) -> int:
        return len(self.scalings) + sum(self.indicators)

    def names(self) -> DataFrame:
        """Return the index (``feature_no``) and name (``feature``) of every feature."""
        rows = [
            {"feature_no": index, "feature": scaling.name}
            for index, scaling in enumerate(self.scalings)
        ]
        numeric_df = create_small_table(
            self.categories.sparkSession, rows, "feature_no int, feature string"
        )
        return numeric_df.union(self.categories.select(numeric_df.columns))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the arrays ``numbers`` (numeric features) and ``active`` (indicator index per categorical column, or -1).

        Numeric features that are still null after imputation become 0, the mean of a standardized feature.
        """
        numeric_features = F.array(
            *(F.zeroifnull(scaling.expression()) for scaling in self.scalings)
        )
        return self._with_active(df).withColumn(
            "numbers", numeric_features.cast("array<double>")
        )

    def long_form(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per input row and feature, with ``feature_no``, ``feature`` and ``value``."""
        numeric_features = F.array(
            *(scaling.expression() for scaling in self.scalings)
        ).cast("array<double>")
        encoded_df = self._with_active(df).select(
            *keys, "active", numeric_features.alias("numbers")
        )
        exploded_df = encoded_df.withColumn(
            "feature_no", F.explode(F.sequence(F.lit(0), F.lit(self.width - 1)))
        )
        indicator_expr = "double(array_contains(active, feature_no))"
        value_expr = f"if(feature_no < size(numbers), get(numbers, feature_no), {indicator_expr}) AS value"
        named_df = plan_dimension_join(self.categories)(
            exploded_df, self.names(), "feature_no"
        )
        return named_df.selectExpr(*keys, "feature_no", "feature", value_expr)

    def gaps(self, df: DataFrame) -> DataFrame:
        """Count the nulls that remain in each numeric ``feature`` after imputation."""
        null_counts = (
            F.count_if(F.isnull(scaling.expression())).alias(scaling.name)
            for scaling in self.scalings
        )
        return df.select(*null_counts).unpivot([], None, "feature", "n_missing")

    def save(self, folder: OutputFolder) -> dict[str, Any]:
        """Write the categories table and return the remaining metadata for the caller to serialize."""
        folder.write(CATEGORIES, self.categories)
        scalings = list(map(asdict, self.scalings))
        return {
            "scalings": scalings,
            "categorical": self.categorical,
            "indicators": self.indicators,
        }

    @classmethod
    def load(cls, folder: OutputFolder, metadata: Mapping[str, Any]) -> Self:
        scalings = [Scaling(**entry) for entry in metadata["scalings"]]
        return cls(
            scalings,
            metadata["categorical"],
            metadata["indicators"],
            folder.read(CATEGORIES),
        )

    @cached_property
    def _codes(self) -> CodeBook:
        return CodeBook(
            self.categories.selectExpr("slot", "value", "n", "feature_no AS code")
        )

    def _with_active(self, df: DataFrame) -> DataFrame:
        code_cols = [f"_active_{slot}" for slot in range(len(self.categorical))]
        active = F.array(*(F.coalesce(name, F.lit(-1)) for name in code_cols)).cast(
            "array<int>"
        )
        return (
            self._codes.encode(df, self.categorical, code_cols)
            .withColumn("active", active)
            .drop(*code_cols)
        )


@dataclass(frozen=True)
class FeatureSpec:
    """Specifies which columns become features and how they are encoded.

    ``scaled`` columns are standardized by their population standard deviation, after median imputation
    if ``fill_gaps`` is set; a constant column is only centred. ``copied`` columns pass through unchanged.
    ``flags`` maps a column to the single value that is encoded as 1. ``one_hot`` columns get one
    indicator per value in code point order, omitting the first if ``drop_first`` is set.
    """

    scaled: Sequence[str]
    fill_gaps: bool = False
    copied: Sequence[str] = ()
    flags: Mapping[str, str] = field(default_factory=dict)
    one_hot: Sequence[str] = ()
    drop_first: bool = False

    def fit(self, df: DataFrame) -> FeatureEncoder:
        fit_scalings = _fit_imputed_scalings if self.fill_gaps else _fit_scalings
        scalings, (categories_df, indicator_counts) = run_concurrently(
            df.sparkSession,
            lambda: fit_scalings(df, self.scaled),
            lambda: self._categories(df),
        )
        all_scalings = [
            scalings.get(column, Scaling(column))
            for column in (*self.scaled, *self.copied)
        ]
        return FeatureEncoder(
            all_scalings, [*self.flags, *self.one_hot], indicator_counts, categories_df
        )

    def _categories(self, df: DataFrame) -> tuple[DataFrame, list[int]]:
        """Return the encoder's categories table and the number of indicators per slot."""
        counts_df = count_categories(df, self.one_hot)
        if self.drop_first:
            counts_df = counts_df.join(
                counts_df.groupBy("slot").agg(F.min("value").alias("value")),
                ["slot", "value"],
                "anti",
            )
        feature_name = F.concat_ws(
            "_", F.get(typed_literal(self.one_hot, "array<string>"), "slot"), "value"
        )
        flag_rows = [
            dict(slot=slot, value=value, n=1, feature=column)
            for slot, (column, value) in enumerate(self.flags.items())
        ]
        categories_df = create_small_table(
            df.sparkSession,
            flag_rows,
            "slot int, value string, n bigint, feature string",
        )
        categories_df = categories_df.union(
            counts_df.select(F.col("slot") + len(flag_rows), "value", "n", feature_name)
        )
        indexed_df = number_rows(
            categories_df,
            ["slot", "value"],
            "feature_no",
            start=len(self.scaled) + len(self.copied),
        )
        count_by_slot = dict(indexed_df.groupBy("slot").count().collect())
        indicator_counts = [
            count_by_slot.get(slot, 0)
            for slot in range(len(flag_rows) + len(self.one_hot))
        ]
        return (
            indexed_df.withColumn("feature_no", F.col("feature_no").cast("int")),
            indicator_counts,
        )


def _fit_scalings(df: DataFrame, columns: Sequence[str]) -> dict[str, Scaling]:
    by_column = UnpivotedCells.of_columns(df, columns).rows.dropna().groupBy("slot")
    stats_df = by_column.agg(
        F.avg("value"), F.stddev_pop("value"), F.min("value"), F.max("value")
    )
    scalings = {}
    for slot, mean, std, min_value, max_value in stats_df.collect():
        centre, scale = (mean, std) if min_value < max_value else (min_value, 1.0)
        scalings[columns[slot]] = Scaling(columns[slot], None, centre, scale)
    return scalings


def _fit_imputed_scalings(df: DataFrame, columns: Sequence[str]) -> dict[str, Scaling]:
    """Fit scalings with median imputation, deriving the imputed moments analytically to avoid a second scan."""
    stats_df = column_statistics(df, columns).select(
        "column_name", "n", "n_missing", "mean", "std", "median"
    )
    scalings = {}
    for column, n, n_missing, mean, std, median in stats_df.filter("n > 0").collect():
        n_rows = n + n_missing
        median_offset = median - mean
        sum_of_squares = (n - 1) * (
            std or 0.0
        ) ** 2 + median_offset**2 * n * n_missing / n_rows
        imputed_std = math.sqrt(sum_of_squares / n_rows) or 1.0
        scalings[column] = Scaling(
            column, median, mean + median_offset * n_missing / n_rows, imputed_std
        )
    return scalings
