"""Label encoding for categorical columns. Codes are stored in a lookup table, so any cardinality is supported."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.functions.columns import typed_literal, quoted
from tablelab.operators.cells import UnpivotedCells
from tablelab.operators.ordering import rank_within_groups
from tablelab.operators.profile import count_values
from tablelab.operators.relational import plan_dimension_join
from tablelab.workspace import checkpoint


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count ``n`` of each non-null ``value`` (as a string) per ``slot``, the index into ``columns``."""
    return (
        UnpivotedCells.of_columns(df, columns, "string")
        .rows.dropna()
        .groupBy("slot", "value")
        .agg(F.count("*").alias("n"))
    )


class CodeBook:
    """Looks up codes in a materialized ``count_categories`` table that has an added ``code`` column.

    A small table is broadcast once for all columns. A large one is filtered and joined per column, with
    hot keys spread across partitions. Key counts come from the input, or from the table when streaming.
    """

    def __init__(self, table: DataFrame):
        self._table = table
        self._join = plan_dimension_join(table)

    def encode(
        self, df: DataFrame, columns: Sequence[str], output_cols: Sequence[str]
    ) -> DataFrame:
        """Add the codes of ``columns`` as ``output_cols``. Null and unseen values get a null code."""
        join_keys = [f"_category_{slot}" for slot in range(len(columns))]
        input_key_exprs = (
            f"concat('{slot}:', {quoted(column)}) AS {join_keys[slot]}"
            for slot, column in enumerate(columns)
        )
        encoded_df = df.selectExpr("*", *input_key_exprs)
        lookup_key_expr = "concat(slot, ':', value)"
        counts_df = (
            self._table
            if self._join.small or df.isStreaming
            else checkpoint(count_categories(df, columns))
        )
        for slot, output_col in enumerate(output_cols):
            lookup_df, key_counts_df = self._table, None
            if not self._join.small:
                lookup_df = lookup_df.filter(f"slot = {slot}")
                key_counts_df = counts_df.filter(f"slot = {slot}").selectExpr(
                    f"{lookup_key_expr} AS {join_keys[slot]}", "n"
                )
            codes_df = lookup_df.selectExpr(
                f"{lookup_key_expr} AS {join_keys[slot]}",
                f"code AS {quoted(output_col)}",
            )
            encoded_df = self._join(
                encoded_df, codes_df, join_keys[slot], "left", key_counts_df
            )
        return encoded_df.drop(*join_keys)


def fit_label_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count ``n`` and zero-based ``code`` per ``column_name`` and ``value``, coded in code point order."""
    ranked_df = rank_within_groups(
        count_values(df, columns).dropna(), ["column_name"], ["value"], "rank"
    )
    return ranked_df.selectExpr("column_name", "value", "int(rank - 1) AS code", "n")


def label_encode(
    df: DataFrame, codes_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_code`` per column to a batch or streaming DataFrame. Null and unseen values get a null code."""
    slot = (
        F.array_position(typed_literal(columns, "array<string>"), F.col("column_name"))
        - 1
    )
    code_book = CodeBook(
        codes_df.withColumn("slot", slot).filter("slot >= 0").drop("column_name")
    )
    return code_book.encode(df, columns, [f"{column}_code" for column in columns])
