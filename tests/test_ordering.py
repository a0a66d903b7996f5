"""Test row numbering, running totals and quantiles against plain Python, using heavily skewed groups."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import accumulate, combinations, pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelab.operators.cells import UnpivotedCells
from tablelab.operators.ordering import (
    OrderedGroups,
    add_row_numbers_asc_desc,
    number_rows,
    running_totals,
    top_k,
    top_k_per_group,
)
from tablelab.operators.quantiles import (
    FrequencyTable,
    bracketed_counts,
    column_statistics,
    quantile,
    sketch_columns,
)
from tablelab.operators.relational import latest_per_key
from tablelab.session import MAX_ROWS_PER_TASK
from tests.support import LARGE_DATA_CONF, assert_same_rows, settings

draw = random.Random(2)
ROWS = [
    (
        number,
        draw.choice(["heavy", "heavy", "heavy", "b", "c", None]),
        draw.choice([1.5, None, draw.gauss(0, 9)]),
    )
    for number in range(600)
] + [(600, "lone", 4.0), (601, "blank", None)]

GROUPS = defaultdict(list)
for row in ROWS:
    GROUPS[row[1]].append(row)


@pytest.fixture(params=["whole groups", "cut into ranges"])
def table(spark, request):
    with settings(
        spark,
        (
            LARGE_DATA_CONF | {MAX_ROWS_PER_TASK: 40}
            if request.param == "cut into ranges"
            else {}
        ),
    ):
        yield spark.createDataFrame(ROWS, "id bigint, name string, x double")


def test_row_numbers_are_consecutive(table):
    sorted_rows = sorted(ROWS, key=lambda row: (row[2] is None, -(row[2] or 0), row[0]))
    numbered_df = number_rows(table, [F.desc_nulls_last("x"), "id"], "place")
    assert_same_rows(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)],
    )


def test_asc_desc_row_numbers_match_descending_sort(table):
    descending_df = number_rows(table, [F.desc_nulls_last("x"), "id"], "down")
    assert_same_rows(
        add_row_numbers_asc_desc(table, "x", "id", "up", "down").drop("up"),
        descending_df,
    )


def test_with_next_returns_next_row_in_group(table):
    result = OrderedGroups.of(table, ["name"], ["id"]).with_next(
        ["id"], {"later": F.col("_next.id")}
    )
    expected = [
        pair
        for rows in GROUPS.values()
        for pair in pairwise([*(row[0] for row in rows), None])
    ]
    assert_same_rows(result.rows.select("id", "later"), expected)


def test_packed_versions_preserve_order_at_boundary_values(spark):
    timestamps = [
        datetime(1, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(1970, 1, 1),
        datetime.max,
    ]
    pairs = list(combinations(product(timestamps, [-(2**63), -1, 0, 2**63 - 1]), 2))
    rows = [(key, *version) for key, pair in enumerate(pairs) for version in pair]
    versions_df = spark.createDataFrame(rows, "key int, at timestamp_ntz, id bigint")
    expected = [(key, *max(pair)) for key, pair in enumerate(pairs)]
    assert_same_rows(latest_per_key(versions_df, ["key"], ["at", "id"]), expected)


def test_running_totals_per_group(table):
    expected = [
        (*row, running_total, sum(other[0] for other in rows))
        for rows in GROUPS.values()
        for row, running_total in zip(rows, accumulate(row[0] for row in rows))
    ]
    assert_same_rows(running_totals(table, ["name"], ["id"], ["id"]), expected)


def test_running_totals_without_groups(table):
    actual = running_totals(table.select("id"), [], ["id"], ["id"])
    assert_same_rows(actual, [(n, n * (n + 1) // 2, 601 * 301) for n in range(602)])


def test_skewed_group_is_split_across_partitions(spark):
    skewed_df = spark.range(20_000).withColumn("name", F.lit("heavy"))
    with settings(spark, {MAX_ROWS_PER_TASK: 1000}):
        totals_df = running_totals(skewed_df, ["name"], ["id"], ["id"])
        partition_counts = (
            totals_df.groupBy(F.spark_partition_id())
            .agg(F.count("id_running"))
            .collect()
        )
    assert max(row_count for _, row_count in partition_counts) < 2000


def test_top_k_ranks_start_at_one(table):
    assert_same_rows(
        top_k(table, [F.desc("id")], 300), [(602 - row[0], *row) for row in ROWS[-300:]]
    )


def test_top_k_ranks_are_correct_when_limit_is_optimized_away(spark):
    assert_same_rows(top_k(spark.range(1, numPartitions=3), ["id"], 5), [(1, 0)])


def test_top_k_per_group(table):
    expected = [
        (*row, rank)
        for rows in GROUPS.values()
        for rank, row in enumerate(rows[::-1][:3], start=1)
    ]
    assert_same_rows(top_k_per_group(table, ["name"], [F.desc("id")], 3), expected)


def test_summary_statistics_match_numpy(table):
    quantiles = {"p0": 0, "p01": 0.01, "median": 0.5, "p83": 0.83, "p100": 1}

    def describe(name: str | None, rows: list[tuple]) -> tuple:
        values = [row[2] for row in rows if row[2] is not None]
        if not values:
            return name, 0, len(rows), *[None] * 10
        stddev = np.std(values, ddof=1) if len(values) > 1 else None
        mode = min(values, key=lambda value: (-Counter(values)[value], value))
        stats = (np.mean(values), stddev, min(values), max(values), mode)
        return (
            name,
            len(values),
            len(rows) - len(values),
            *stats,
            *np.quantile(values, list(quantiles.values())),
        )

    summary = FrequencyTable.of(table, ["name"], "x").summary(quantiles)
    assert_same_rows(summary, [describe(name, rows) for name, rows in GROUPS.items()])


@pytest.mark.parametrize("rows", [2001, 100_000])
def test_quantiles_are_exact_and_rank_only_bracketed_values(spark, rows):
    columns = {
        "distinct": "tan(id)",
        "sorted": "id",
        "tied": "if(id % 3 = 0, 0.5, id % 7)",
        "halves": "id % 2",
    }
    df = spark.range(rows, numPartitions=5).selectExpr(
        *(f"double({sql}) AS `{name}`" for name, sql in columns.items())
    )
    probs = {"p0": 0, "p01": 0.01, "median": 0.5, "p83": 0.83, "p100": 1}
    pdf = df.toPandas()
    expected = [
        (name, pdf[name].std(), *pdf[name].quantile(list(probs.values())))
        for name in columns
    ]
    assert_same_rows(
        column_statistics(df, list(columns), probs).select(
            "column_name", "std", *probs
        ),
        expected,
        1e-12,
    )
    cells = UnpivotedCells.of_columns(df, ["distinct"])
    assert (
        bracketed_counts(cells, sketch_columns(cells, [0.25, 0.5, 0.75])).count()
        < 0.015 * rows
    )


def test_stddev_is_numerically_stable_with_large_mean(spark):
    df = spark.range(1000).selectExpr("1e9 + id % 10 / 8 AS `a.b`")
    stats = column_statistics(df, ["a.b"]).first()
    assert (stats.column_name, stats.n_missing) == ("a.b", 0)
    assert stats.std == pytest.approx(
        np.std(np.arange(1000) % 10 / 8, ddof=1), rel=1e-12
    )


def test_quantile_handles_empty_input_and_rejects_invalid_probability(spark):
    assert quantile(spark.range(0), "id", 0.5) is None
    with pytest.raises(ValueError, match="probability"):
        quantile(spark.range(3), "id", 50)
