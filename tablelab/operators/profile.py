"""Column-level data profiling. Each function scans each input table once, or twice for quantiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampNTZType

from tablelab.functions.columns import typed_literal, quoted
from tablelab.functions.dates import epoch_micros, from_epoch_seconds
from tablelab.operators.cells import UnpivotedCells
from tablelab.operators.ordering import rank_within_groups
from tablelab.operators.quantiles import QUARTILES, describe_cells
from tablelab.operators.relational import create_small_table, union_all, with_share
from tablelab.operators.selection import RANGE, VALUE, group_quantiles

Tables = Mapping[str, DataFrame]

_FIVE_NUMBER_SUMMARY = ("min_value", *QUARTILES, "max_value")


class NonNullCounter:
    """Counts non-null values in ``columns`` while ``rows`` is written, avoiding an extra scan.

    Each row counts ``weight`` times. There must be no shuffle between ``rows`` and the write, because
    Spark deduplicates metrics from retried tasks only in a job's final stage. ``df`` should belong to
    a session from ``create_observation_session``.
    """

    def __init__(
        self, df: DataFrame, columns: Sequence[str] | None = None, weight: str = "1"
    ):
        self.dtypes = [(name, dict(df.dtypes)[name]) for name in columns or df.columns]
        self._observation = Observation()
        self.rows = df.observe(
            self._observation, *map(F.expr, _count_exprs(self.dtypes, weight))
        )

    def counts(self) -> DataFrame:
        """Return the counts as a single row. Available only after ``rows`` has been written."""
        return create_small_table(
            self.rows.sparkSession,
            [self._observation.get],
            "n_rows bigint, filled array<bigint>",
        )


def table_info(tables: Mapping[str, DataFrame | NonNullCounter]) -> DataFrame:
    """Return each column's position, data type and non-null count, with its table's row and column counts."""
    return union_all(
        {name: _column_info(table) for name, table in tables.items()}, "table_name"
    )


def _count_exprs(
    dtypes: Sequence[tuple[str, str]], weight: str = "1"
) -> tuple[str, str]:
    non_null_sql = ", ".join(
        f"nvl(sum(nvl2({quoted(name)}, {weight}, 0)), 0)" for name, _ in dtypes
    )
    return f"nvl(sum({weight}), 0) AS n_rows", f"array({non_null_sql}) AS filled"


def _column_info(table: DataFrame | NonNullCounter) -> DataFrame:
    fields = [{"name": name, "kind": dtype} for name, dtype in table.dtypes]
    counts_df = (
        table.counts()
        if isinstance(table, NonNullCounter)
        else table.selectExpr(*_count_exprs(table.dtypes))
    )
    return (
        counts_df.selectExpr("n_rows", "posexplode(filled) AS (place, n_present)")
        .withColumn(
            "declared", typed_literal(fields, "array<struct<name string, kind string>>")
        )
        .selectExpr(
            "declared[place].name AS column_name",
            "place + 1 AS column_no",
            "declared[place].kind AS data_type",
            "n_rows",
            f"{len(fields)} AS n_columns",
            "n_present",
        )
    )


def missing_report(info_df: DataFrame) -> DataFrame:
    """Report null count, percentage and ``rank`` (most nulls first) for the ``table_info`` columns with nulls."""
    by_table = Window.partitionBy("table_name")
    missing_df = info_df.withColumn("n_missing", F.expr("n_rows - n_present")).filter(
        "n_missing > 0"
    )
    return missing_df.select(
        "table_name",
        "column_name",
        "n_missing",
        F.expr("100D * n_missing / n_rows AS percent_missing"),
        F.sum("n_missing").over(by_table).alias("table_missing"),
        F.row_number()
        .over(by_table.orderBy(F.desc("n_missing"), "column_name"))
        .alias("rank"),
    )


def describe_numeric(tables: Tables) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of every numeric column."""
    stats_df = describe_cells(UnpivotedCells.of_tables(tables, NumericType, "double"))
    return stats_df.select(
        "table_name", "column_name", "n", "mean", "std", *_FIVE_NUMBER_SUMMARY
    )


def describe_timestamps(tables: Tables) -> DataFrame:
    """Compute the count, mean, min, max and exact quartiles of every timestamp_ntz column, floored to the second."""
    cells = UnpivotedCells.of_tables(tables, TimestampNTZType, "timestamp_ntz")
    # A sum of microseconds exceeds double precision, so compute the mean with integer arithmetic.
    sum_micros = f"sum(CAST(bigint({VALUE}) AS decimal(22)))"
    divisor = f"(nullif(count({VALUE}), 0) * 1000000BD)"
    extra_aggs = RANGE | {
        "mean_seconds": f"({sum_micros} - pmod({sum_micros}, {divisor})) DIV {divisor}"
    }
    stats_df = group_quantiles(
        cells.padded(), epoch_micros("value"), ["slot"], also=extra_aggs
    ).table.select(
        "slot",
        "n",
        from_epoch_seconds("mean_seconds").alias("mean"),
        *(
            from_epoch_seconds(F.expr(f"floor({name} / 1e6)")).alias(name)
            for name in _FIVE_NUMBER_SUMMARY
        ),
    )
    return cells.name(stats_df)


def describe_categorical(tables: Tables) -> DataFrame:
    """Compute the count, distinct count and most frequent value (smallest on ties) of every string column."""
    cells = UnpivotedCells.of_tables(tables, StringType, "string")
    counts_df = (
        cells.padded().groupBy("slot", "value").agg(F.count("value").alias("hits"))
    )
    stats_df = counts_df.groupBy("slot").agg(
        F.expr("sum(hits) AS n"),
        F.expr("count(value) AS n_distinct"),
        F.expr("min_by(value, struct(-hits, value)) AS top_value"),
        F.expr("nullif(max(hits), 0) AS top_count"),
    )
    return cells.name(stats_df)


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count ``n`` for each ``column_name`` and ``value`` (cast to string), including nulls."""
    cells = UnpivotedCells.of_columns(df, columns, "string")
    return cells.name(cells.rows.groupBy("slot", "value").agg(F.count("*").alias("n")))


def value_counts(
    df: DataFrame, columns: Sequence[str], *, keep_missing: bool = True
) -> DataFrame:
    """Return ``count_values`` with a ``rank`` per column, by descending count, then by value with nulls last."""
    counts_df = count_values(df, columns)
    order = [F.desc("n"), F.asc_nulls_last("value")]
    ranked_df = rank_within_groups(
        counts_df if keep_missing else counts_df.dropna(),
        ["column_name"],
        order,
        "rank",
    )
    return ranked_df.select("column_name", "rank", "value", "n")


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``column_name`` and distinct non-null ``value``."""
    return count_values(df, columns).drop("n").filter("value IS NOT NULL")


def class_distribution(
    df: DataFrame, label_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` and ``share`` of each non-null label, overall or per group."""
    counts_df = (
        df.filter(F.isnotnull(label_col))
        .groupBy(*keys, label_col)
        .agg(F.count("*").alias("n"))
    )
    return with_share(counts_df, "n", keys)
