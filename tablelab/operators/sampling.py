"""Deterministic exact-size samples, splits and shuffles that depend only on the data and the seed.

Each row's random number is a hash of its unique key, so neither file layout nor task retries can
change the result. Selecting the ``k`` lowest hashes needs no full sort: two counting passes over the
key column find the cutoff, and the sample is then a simple filter.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.functions.columns import ColumnOrName, quoted
from tablelab.operators.ordering import (
    partition_offset,
    running_totals,
    top_k_per_group,
)
from tablelab.operators.relational import plan_dimension_join
from tablelab.session import max_rows_per_task, shuffle_partitions
from tablelab.workspace import checkpoint_with_aggregates

_BUCKET_BITS = 12

# Samples up to this size use a per-task top-k, which avoids the counting passes.
_SMALL_ROW_COUNT = 100


def random_hash(seed: int, *keys: ColumnOrName) -> Column:
    """Return a deterministic, uniformly distributed 64-bit hash; distinct integer keys never collide."""
    return F.xxhash64(F.lit(seed), *keys)


def random_uniform(seed: int, *keys: ColumnOrName) -> Column:
    """Return a deterministic, uniformly distributed number in ``[0, 1)``."""
    return F.shiftrightunsigned(random_hash(seed, *keys), 11) / float(2**53)


def _compute_cutoffs(
    df: DataFrame,
    stratum: Column,
    row_hash: Column,
    sample_size_fn: Callable[[int], int],
    *aggregates: str,
) -> tuple:
    """Compute each ``stratum``'s ``size``, its sample ``quota`` and its ``cutoff``, the highest hash within the quota.

    ``sample_size_fn`` maps the total row count to the sample size. Rows are bucketed by the leading
    bits of their hash, and only the bucket containing the cutoff is ranked. Returns the cutoff table
    followed by the values of ``aggregates``.
    """
    bucket = F.shiftright(row_hash, 64 - _BUCKET_BITS)
    hashes = df.select(stratum, bucket, row_hash).toDF("stratum", "bucket", "draw")
    stratum_window = Window.partitionBy("stratum")
    window_sums = {
        "size": F.sum("count").over(stratum_window),
        "before": F.sum("count").over(stratum_window.orderBy("bucket"))
        - F.col("count"),
    }
    histogram = hashes.groupBy("stratum", "bucket").count().withColumns(window_sums)
    histogram_aggs = (
        "nvl(sum(count), 0)",
        "count_if(before = 0)",
        "nvl(max(count), 0)",
    )
    buckets, total, n_strata, max_bucket_size = checkpoint_with_aggregates(
        histogram, *histogram_aggs
    )
    quotas = allocate_quotas(
        buckets.filter("before = 0").select("stratum", "size"),
        sample_size_fn(total),
        total,
        n_strata,
    )
    with_quotas = buckets.join(quotas, ["stratum", "size"]).withColumn(
        "place", F.expr("greatest(quota, 1) - before")
    )
    cutoff_buckets = with_quotas.filter("place BETWEEN 1 AND count").drop(
        "count", "before"
    )
    candidates = plan_dimension_join(cutoff_buckets, n_strata)(
        hashes, cutoff_buckets, ["stratum", "bucket"]
    )
    counts = candidates.groupBy(candidates.columns).agg(F.count("*").alias("n"))
    ranked = running_totals(
        counts, ["stratum"], ["draw"], ["n"], min(n_strata * max_bucket_size, total)
    )
    cutoff_rows = ranked.filter("place > n_running - n AND place <= n_running")
    cutoffs, n_ties, *agg_values = checkpoint_with_aggregates(
        cutoff_rows, "count_if(quota > 0 AND place < n_running)", *aggregates
    )
    if n_ties:
        raise ValueError("The sampling key must be unique.")
    return (
        cutoffs.selectExpr(
            "stratum", "size", "quota", "if(quota > 0, draw, NULL) AS cutoff"
        ),
        *agg_values,
    )


def allocate_quotas(
    sizes: DataFrame, sample_size: int, total: int, n_strata: int
) -> DataFrame:
    """Add each ``stratum``'s ``quota`` of ``sample_size`` by the largest remainder method, breaking ties by lowest stratum.

    ``sizes`` has ``n_strata`` rows, whose ``size`` values sum to ``total``.
    """
    numerator_sql = f"CAST(size AS decimal(19)) * {sample_size}"
    divisor = max(total, 1)
    shares = sizes.selectExpr(
        "*",
        f"{numerator_sql} DIV {divisor} AS whole",
        f"{numerator_sql} % {divisor} AS rest",
        "1 AS one",
    )
    order = [F.desc("rest"), "stratum"]
    ranked = running_totals(
        shares.withColumn("all", F.lit(0)), ["all"], order, ["whole", "one"], n_strata
    )
    return ranked.selectExpr(
        "stratum",
        "size",
        f"whole + int(one_running <= {sample_size} - whole_total) AS quota",
    )


def _sample(
    df: DataFrame, key: str, seed: int, sample_size_fn: Callable[[int], int]
) -> DataFrame:
    cutoff_row = _compute_cutoffs(df, F.lit(0), random_hash(seed, key), sample_size_fn)[
        0
    ].first()
    return df.filter(random_hash(seed, key) <= F.lit(cutoff_row and cutoff_row.cutoff))


def sample_rows(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, or all rows if there are fewer."""
    if n <= _SMALL_ROW_COUNT:
        return df.orderBy(random_hash(seed, key)).limit(n)
    return _sample(df, key, seed, lambda total: min(n, total))


def sample_fraction(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Sample exactly ``fraction`` of the rows without replacement, rounding the row count half to even."""
    return _sample(df, key, seed, lambda total: round(_to_fraction(fraction) * total))


def _to_fraction(fraction: float) -> Fraction:
    """Validate the fraction and convert it via its decimal string, so that 0.1 of 25 rows is exactly 2.5."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A fraction must lie from 0 to 1, not {fraction}.")
    return Fraction(str(fraction))


def sample_per_group(
    df: DataFrame, group_keys: Sequence[str], key: str, n: int, seed: int
) -> DataFrame:
    """Sample exactly ``n`` rows per group without replacement, keeping all rows of smaller groups."""
    return top_k_per_group(df, group_keys, [random_hash(seed, key), key], n).drop(
        "rank"
    )


def shuffle_rows(
    df: DataFrame, key: str, seed: int, output_col: str = "row_no"
) -> DataFrame:
    """Assign zero-based row numbers in random order."""
    return _shuffle(df, key, seed, output_col)[0]


def _shuffle(
    df: DataFrame, key: str, seed: int, output_col: str
) -> tuple[DataFrame, int]:
    # The leading hash bits split the rows into equal-width range buckets, a few dozen per shuffle partition.
    bucket_bits = shuffle_partitions(df.sparkSession).bit_length() + 4
    row_hash = random_hash(seed, key)
    bucket = F.shiftright(row_hash, 64 - bucket_bits) + 2 ** (bucket_bits - 1)
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    rank = F.row_number().over(Window.partitionBy(bucket).orderBy(row_hash, key))
    return df.withColumn(
        output_col, partition_offset(bucket, bucket_sizes) + rank - 1
    ), sum(bucket_sizes.values())


def sample_with_replacement(
    df: DataFrame, key: str, seed: int, n: int | None = None
) -> DataFrame:
    """Sample ``n`` rows with replacement, numbered from 0 in ``draw_no``; ``n`` defaults to the row count."""
    numbered, total = _shuffle(df, key, seed, "_row")
    spark = df.sparkSession
    n = total if n is None else n
    draws = spark.range(n, numPartitions=n // max_rows_per_task(spark) + 1).toDF(
        "draw_no"
    )
    sampled_indices = draws.withColumn(
        "_row", F.pmod(random_hash(seed + 1, "draw_no"), F.lit(max(total, 1)))
    )
    return sampled_indices.join(numbered, "_row").drop("_row")


@dataclass(frozen=True)
class StratifiedSplit:
    """Labelled ``rows`` with ``split`` and ``class_weight`` columns, plus per-class counts in ``classes``.

    The weights are balanced so that every class has the same total training weight, and are null for
    classes with no training rows. ``classes`` has the columns ``label``, ``n_train`` and ``n_test``.
    """

    rows: DataFrame
    label: str
    classes: DataFrame
    train_size: int
    test_size: int

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("split = 'train'")


def stratified_split(
    df: DataFrame, key: str, label: str, seed: int, test_fraction: float = 0.25
) -> StratifiedSplit:
    """Assign labelled rows to 'train' or 'test', preserving class proportions for any number of classes."""
    labelled = df.filter(F.isnotnull(label))
    row_hash = random_hash(seed, key)
    aggregates = (
        "nvl(sum(size - quota), 0)",
        "nvl(sum(quota), 0)",
        "count_if(size > quota)",
        "count(*)",
    )
    cutoffs, n_train, n_test, n_train_classes, n_classes = _compute_cutoffs(
        labelled,
        F.col(label),
        row_hash,
        lambda total: math.ceil(_to_fraction(test_fraction) * total),
        *aggregates,
    )
    cutoffs = cutoffs.selectExpr(
        "stratum AS label", "size - quota AS n_train", "quota AS n_test", "cutoff"
    )
    weight = F.expr(f"try_divide({n_train}D, {n_train_classes} * n_train)")
    class_lookup = cutoffs.select("label", "cutoff", weight).toDF(
        label, "_cutoff", "_weight"
    )
    joined = plan_dimension_join(class_lookup, n_classes)(labelled, class_lookup, label)
    new_columns = {
        "split": F.when(row_hash <= F.col("_cutoff"), "test").otherwise("train"),
        "class_weight": F.col("_weight"),
    }
    rows = joined.withColumns(new_columns).select(
        *map(quoted, dict.fromkeys([*df.columns, *new_columns]))
    )
    return StratifiedSplit(rows, label, cutoffs.drop("cutoff"), n_train, n_test)
