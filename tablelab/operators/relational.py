"""Skew-resistant joins, group shares and last-write-wins deduplication."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablelab.functions.columns import all_not_null, typed_literal, quoted
from tablelab.functions.dates import epoch_micros
from tablelab.functions.numbers import round_half_even
from tablelab.session import max_broadcast_bytes, max_rows_per_task, shuffle_partitions
from tablelab.workspace import checkpoint, checkpoint_with_aggregates

# Per-row and per-field overhead in a broadcast hash table, excluding variable-length data.
_BYTES_PER_ROW = 48
_BYTES_PER_FIELD = 16

# Bits needed to encode each type as an integer, and the bits available in a decimal.
_ORDINAL_BITS = {"boolean": 1, "int": 32, "date": 32, "timestamp_ntz": 61, "bigint": 64}
_TO_ORDINAL = {"date": F.unix_date, "timestamp_ntz": epoch_micros}
_DECIMAL_BITS = 126

# Each task's average row count is divided into this many splits. A key larger than one is hot and gets a salt per split.
_SPLITS_PER_TASK = 4
_DEFAULT_SALT_BUCKETS = 32
# The top-k sketch tracks this many keys per potential hot key, capped at Spark's maximum.
_TRACKED_PER_HOT_KEY = 16
_MAX_TRACKED = 1_000_000


def create_small_table(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as fitted statistics, without starting a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(typed_literal(rows, f"array<struct<{schema}>>"))
    )


def union_all(tables: Mapping[str, DataFrame], source: str) -> DataFrame:
    """Union tables by column name, recording each table's name in the ``source`` column.

    Duplicate rows are kept, and missing columns are filled with null.
    """
    tagged_dfs = [
        df.select(F.lit(name).alias(source), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def align_by_key(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join two tables that each have one row per key."""
    return left.join(right, list(keys), "full")


def round_numeric(df: DataFrame, places: int) -> DataFrame:
    """Round every double column using half-even rounding."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns(
        {name: round_half_even(quoted(name), places) for name in double_columns}
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    *,
    gathered: bool = False,
) -> DataFrame:
    """Return the row with the highest ``version`` for each key; tied rows must be exact duplicates.

    Uses an aggregate rather than a window, so frequently updated keys are reduced before the shuffle. Set ``gathered``
    if the data is already partitioned by key: the rows are then sorted, as the aggregate would buffer them twice.
    If all of a key's rows have a null version, its non-key columns are null.
    """
    versioned = df.withColumn("_version", version_sort_key(df, version))
    value_columns = [name for name in df.columns if name not in keys]
    if gathered:
        rank = F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.desc("_version"))
        )
        top_ranked = versioned.withColumn("_place", rank).filter("_place = 1")
        latest = top_ranked.withColumns(
            {
                name: F.when(F.isnotnull("_version"), F.col(name))
                for name in value_columns
            }
        )
    else:
        latest = versioned.groupBy(*keys).agg(
            *(F.max_by(name, "_version").alias(name) for name in value_columns)
        )
    return latest.select(*df.columns)


def partition_change_log(
    df: DataFrame, keys: Sequence[str], version: Sequence[str], source: DataFrame
) -> DataFrame:
    """Repartition a change log by its first key, so ``latest_per_key`` and later steps on that key share one shuffle.

    Hot values of that key are detected in ``source``, the stored table behind ``df``, and first reduced to their
    latest rows across many tasks. If there are no hot keys, ``df`` is scanned only once.
    """
    key_hash = F.xxhash64(keys[0])
    if hot_keys := _find_hot_keys(source, key_hash):
        df = df.filter(~key_hash.isin(hot_keys)).union(
            latest_per_key(df.filter(key_hash.isin(hot_keys)), keys, version)
        )
    return df.repartition(keys[0])


def _find_hot_keys(df: DataFrame, key_expr: Column) -> list[Any]:
    """Find up to four hot keys per task with a fixed-size sketch. Estimation errors affect only performance."""
    n_splits = _SPLITS_PER_TASK * shuffle_partitions(df.sparkSession)
    n_tracked = min(_TRACKED_PER_HOT_KEY * n_splits, _MAX_TRACKED)
    sketch_sql = f"approx_top_k(value, {min(n_splits, n_tracked)}, {n_tracked})"
    total, top_keys = (
        df.select(key_expr.alias("value")).selectExpr("count(*)", sketch_sql).first()
    )
    return [key for key, count in top_keys if count > max(total / n_splits, 1)]


def version_sort_key(df: DataFrame, version: Sequence[str]) -> Column:
    """Combine the ``version`` columns, which must be non-null, into one order-preserving sort key.

    Spark uses sort aggregation for a struct but hash aggregation for a number, so the columns are packed
    into a decimal when they fit.
    """
    if len(version) == 1:
        return F.col(version[0])
    dtypes = [dict(df.dtypes)[name] for name in version]
    if sum(_ORDINAL_BITS.get(dtype, _DECIMAL_BITS) for dtype in dtypes) > _DECIMAL_BITS:
        return F.struct(*version)
    ordinals = [
        _TO_ORDINAL.get(dtype, F.col)(name).cast("decimal(38,0)")
        for name, dtype in zip(version, dtypes)
    ]
    packed = ordinals[0]
    for ordinal, dtype in zip(ordinals[1:], dtypes[1:]):
        packed = packed * Decimal(2 ** _ORDINAL_BITS[dtype]) + ordinal
    return packed


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """Check whether a table of primitive columns and numeric arrays is within the broadcast threshold.

    Scans the table to measure its size, unless the rows are fixed-width and ``max_rows`` is given.
    """
    fixed_bytes, *variable_terms = _row_size_terms(df)
    size_bytes = (
        df.selectExpr(_table_size_sql(df)).first()[0]
        if variable_terms or max_rows is None
        else fixed_bytes * max_rows
    )
    return size_bytes <= max_broadcast_bytes(df.sparkSession)


def _row_size_terms(df: DataFrame) -> list[Any]:
    """Return the fixed bytes per row, followed by a SQL size expression for each variable-length column."""
    string_sizes = [
        f"nvl(octet_length({quoted(name)}), 0)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    array_sizes = [
        f"8 * nvl(array_size({quoted(name)}), 0)"
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    ]
    return [
        _BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns),
        *string_sizes,
        *array_sizes,
    ]


def _table_size_sql(df: DataFrame) -> str:
    return f"nvl(sum(0L + {' + '.join(map(str, _row_size_terms(df)))}), 0)"


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint if the table passes ``fits_broadcast``."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


@dataclass(frozen=True)
class DimensionJoin:
    """Joins rows to a dimension with few rows per key: by broadcast if it is ``small``, else via ``salt_hot_keys``."""

    small: bool

    def __call__(
        self,
        rows: DataFrame,
        dimension: DataFrame,
        keys: str | Sequence[str],
        how: str = "inner",
        key_counts: DataFrame | None = None,
    ) -> DataFrame:
        keys = [keys] if isinstance(keys, str) else list(keys)
        if self.small:
            return rows.join(F.broadcast(dimension), keys, how)
        salted, replicated = salt_hot_keys(rows, dimension, keys, key_counts)
        # Null keys never match, so those rows can be spread across all tasks.
        salted = salted.withColumn(
            "_salt",
            F.when(all_not_null(*keys), F.col("_salt")).otherwise(_row_hash(rows)),
        )
        return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def plan_dimension_join(
    dimension: DataFrame, max_rows: int | None = None
) -> DimensionJoin:
    """Choose a join strategy for tables derived from ``dimension`` and no larger than it; see ``fits_broadcast``."""
    return DimensionJoin(fits_broadcast(dimension, max_rows))


def salt_hot_keys(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return both tables with an extra ``_salt`` join key that spreads only the hot keys across tasks.

    The hot keys, at most four per task, are broadcast. Their rows are distributed over as many salts as
    needed, and only their rows in ``dimension`` are replicated; everything else is shuffled once. Hot keys
    are detected by an extra scan of the keys in ``rows``, or from ``key_counts``, which holds the keys and
    their expected row count ``n``. Inaccurate counts affect only performance. A stream cannot be counted,
    so without ``key_counts`` all of its keys are treated as hot.
    """
    if key_counts is None and rows.isStreaming:
        replicated = dimension.withColumn(
            "_salt", F.expr(f"explode(sequence(0, {_DEFAULT_SALT_BUCKETS - 1}))")
        )
        return (
            rows.withColumn(
                "_salt", F.pmod(_row_hash(rows), F.lit(_DEFAULT_SALT_BUCKETS))
            ),
            replicated,
        )
    # Equal numbers of different types hash differently, so cast every table's keys to their types in ``rows``.
    key_hash = F.xxhash64(
        *(
            F.col(key).cast(field.dataType)
            for key, field in zip(keys, rows.select(*keys).schema)
        )
    )
    count_source, weight = (
        (rows, F.lit(1)) if key_counts is None else (key_counts, F.col("n"))
    )
    counts, total = checkpoint_with_aggregates(
        count_source.groupBy(key_hash.alias("_heavy")).agg(F.sum(weight).alias("n")),
        "sum(n)",
    )
    rows_per_salt = max(
        (total or 0) / (_SPLITS_PER_TASK * shuffle_partitions(rows.sparkSession)), 1
    )
    salt_counts = counts.select(
        "_heavy", F.ceil(F.col("n") / rows_per_salt).alias("_salts")
    )
    hot_keys = F.broadcast(checkpoint(salt_counts.filter("_salts > 1")))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(
            hot_keys, key_hash == F.col("_heavy"), "left"
        ).fillna(1, "_salts")
        return with_salt_counts.withColumn("_salt", salt).drop("_heavy", "_salts")

    all_salts = F.expr("explode(sequence(0, _salts - 1))")
    return add_salt(rows, F.pmod(_row_hash(rows), F.col("_salts"))), add_salt(
        dimension, all_salts
    )


def _row_hash(rows: DataFrame) -> Column:
    """Hash the partition id and integer columns, so the value is stable on task retry but varies within a partition."""
    integer_columns = (
        quoted(field.name)
        for field in rows.schema
        if isinstance(field.dataType, IntegralType)
    )
    return F.xxhash64(F.spark_partition_id(), *integer_columns)


def join_per_group(df: DataFrame, figures: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``figures``, which has one row per group, using null-safe key equality.

    This unsalted join suits a ``df`` with few rows per group; use ``look_up_per_group`` for skewed data.
    With no keys, the single row of ``figures`` is attached as a scalar subquery.
    """
    if not keys:
        packed = df.withColumn("_figures", figures.select(F.struct("*")).scalar())
        return packed.select("*", "_figures.*").drop("_figures")
    aliases = {key: f"_group_{i}" for i, key in enumerate(keys)}
    join_condition = [F.equal_null(key, alias) for key, alias in aliases.items()]
    return df.join(figures.withColumnsRenamed(aliases), join_condition, "left").drop(
        *aliases.values()
    )


@dataclass(frozen=True)
class GroupStats:
    """A ``table`` with one row per group that is cheap to rescan; ``small`` is true if it can be broadcast."""

    table: DataFrame
    keys: Sequence[str]
    small: bool

    @classmethod
    def of(cls, figures: DataFrame, keys: Sequence[str]) -> Self:
        table, size_bytes = checkpoint_with_aggregates(
            figures, _table_size_sql(figures)
        )
        return cls(table, keys, size_bytes <= max_broadcast_bytes(figures.sparkSession))

    def beside(self, df: DataFrame) -> DataFrame:
        """Join the statistics onto a large ``df`` like ``join_per_group``, avoiding a shuffle if they can be broadcast."""
        if not self.keys:
            return join_per_group(df, self.table, self.keys)
        if self.small:
            return join_per_group(df, F.broadcast(self.table), self.keys)
        return join_salted(df, self.table, self.keys)


def look_up_per_group(
    df: DataFrame, figures: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join per-group statistics that are needed only once; see ``GroupStats.beside``."""
    return (
        GroupStats.of(figures, keys).beside(df)
        if keys
        else join_per_group(df, figures, keys)
    )


def join_salted(df: DataFrame, figures: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run ``join_per_group`` with hot keys salted across tasks. ``df`` is scanned twice."""
    return join_per_group(*salt_hot_keys(df, figures, keys), [*keys, "_salt"]).drop(
        "_salt"
    )


def with_share(counts: DataFrame, measure: str, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``share`` to an aggregate: each row's fraction of its group's total ``measure``, or null if the total is 0."""
    counts, n_rows = checkpoint_with_aggregates(counts, "count(*)")
    totals = counts.groupBy(*keys).agg(F.sum(measure).alias("_total"))
    # An aggregate that fits in one task needs no skew handling.
    join = (
        join_per_group
        if n_rows <= max_rows_per_task(counts.sparkSession)
        else look_up_per_group
    )
    return (
        join(counts, totals, keys)
        .withColumn("share", F.try_divide(measure, "_total"))
        .drop("_total")
    )


def group_totals(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return the row count ``n`` and ``total`` per group. Null keys are dropped and an all-null sum is 0."""
    groups = df.dropna(subset=list(keys)).groupBy(*keys)
    return groups.agg(
        F.count("*").alias("n"), F.zeroifnull(F.sum(value)).alias("total")
    )
