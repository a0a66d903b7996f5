"""Test that approximate column profiles and outlier fences stay within their error bounds of the exact results."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tablelab.operators import sketches
from tablelab.plans import profiling, profiling_sql
from tablelab.plans.fraud import approx_outlier_fences
from tests.support import connect_duckdb


@pytest.fixture(params=["odd_data", "medium_data", "empty_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def values_by_key(data_dir: str, sql: str) -> dict[tuple, list]:
    groups = defaultdict(list)
    for *key, value in connect_duckdb(data_dir).sql(sql).fetchall():
        groups[tuple(key)] += [] if value is None else [value]
    return groups


def assert_rank_within(
    values: np.ndarray, estimate: float, share: float, rank_error: float
) -> None:
    assert (values < estimate).sum() <= (share + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (share - rank_error) * len(values) - 1


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir):
    exact = values_by_key(data_dir, profiling_sql.NUMERIC_CELLS)
    actual = profiling.approx_describe_numeric(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(exact)
    for table, column, n, *stats in actual:
        values = np.array(exact[table, column])
        assert n == len(values)
        if n == 0:
            assert stats == [None] * 5
            continue
        assert stats == sorted(stats)
        assert (stats[0], stats[-1]) == (values.min(), values.max())
        for estimate, probability in zip(stats[1:], (0.25, 0.5, 0.75)):
            assert_rank_within(values, estimate, probability, 0.001)


def test_approx_distinct_and_top_counts_are_within_error_bounds(spark, data_dir):
    exact = values_by_key(data_dir, profiling_sql.TEXT_CELLS)
    actual = profiling.approx_describe_categorical(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(exact)
    for table, column, n, n_distinct, top_value, top_count in actual:
        counts = Counter(exact[table, column])
        assert n == counts.total()
        assert n_distinct == pytest.approx(len(counts), rel=0.05, abs=1)
        if n == 0:
            assert (top_value, top_count) == (None, None)
            continue
        assert counts[top_value] >= max(max(counts.values()) - 0.001 * n, 1)
        assert top_count == pytest.approx(counts[top_value], abs=0.001 * n)


def test_iqr_fences_use_approx_quartiles_and_outlier_counts_are_exact(spark, data_dir):
    exact = values_by_key(
        data_dir,
        "SELECT merchant_id, amount FROM (SELECT DISTINCT * FROM card_payments)",
    )
    actual = approx_outlier_fences(spark, data_dir).collect()
    assert sorted(row[:1] for row in actual) == sorted(exact)
    for merchant, n, q1, q3, lower, upper, n_outliers in actual:
        amounts = np.array(exact[merchant,])
        assert n == len(amounts)
        assert_rank_within(amounts, q1, 0.25, 0.01)
        assert_rank_within(amounts, q3, 0.75, 0.01)
        assert (lower, upper) == (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        assert n_outliers == ((amounts < lower - 1e-9) | (amounts > upper + 1e-9)).sum()


def test_sketches_merged_across_partitions_stay_within_error_bounds(spark):
    n_rows = 1_000_000
    df = spark.range(n_rows, numPartitions=50).selectExpr(
        "id",
        "string(id) AS unique",
        "if(id % 400 = 0, 'often', string(id)) AS mostly_unique",
    )
    numeric_stats = sketches.approx_describe_numeric({"t": df}).first()
    assert [numeric_stats.q1, numeric_stats.median, numeric_stats.q3] == pytest.approx(
        [250_000, 500_000, 750_000], abs=1000
    )
    assert (numeric_stats.n, numeric_stats.min_value, numeric_stats.max_value) == (
        n_rows,
        0,
        n_rows - 1,
    )
    text_stats = {
        row.column_name: row
        for row in sketches.approx_describe_categorical({"t": df}).collect()
    }
    assert text_stats["unique"].n_distinct == pytest.approx(n_rows, rel=0.05)
    assert text_stats["unique"].top_count <= 1000
    assert text_stats["mostly_unique"].top_value == "often"
    assert text_stats["mostly_unique"].top_count == pytest.approx(2500, abs=1000)
