"""Test imputation, repair chains and outlier capping against hand-calculated results."""

import numpy as np
import pytest

from tablelab.operators import repairs
from tablelab.operators.cleaning import cap_outliers, fill_missing, fit_fill_values
from tablelab.operators.distributions import box_stats, correlation_matrix, histogram
from tablelab.operators.profile import describe_categorical, table_info, value_counts
from tablelab.operators.quantiles import FrequencyTable
from tablelab.operators.relational import with_share
from tablelab.session import MAX_ROWS_PER_TASK
from tests.support import LARGE_DATA_CONF, assert_same_rows, physical_plan, settings


def column(spark, values):
    return spark.createDataFrame(
        [(None if value is None else float(value),) for value in values], "x double"
    )


@pytest.mark.parametrize(
    ("chain", "before", "after"),
    [
        ([repairs.impute_median], [1, 2, 3, 10, None], [1, 2, 3, 10, 2.5]),
        ([repairs.impute_mean], [1, 2, 3, 10, None], [1, 2, 3, 10, 4]),
        ([repairs.impute_mode], [3, 2, 3, 2, None, None, None], [3, 2, 3, 2, 2, 2, 2]),
        ([repairs.clamp_to_fences], [1, 2, 3, 10, None], [1, 2, 3, 9.25, None]),
        ([repairs.impute_mean, repairs.clamp_to_fences], [None], [None]),
        # The median is recomputed after the first repair: 70, then 50.
        (
            [repairs.impute_median_above(100), repairs.impute_median_below(18)],
            [10, 20, 30, 110, 120, 130],
            [50, 20, 30, 70, 70, 70],
        ),
        # Values clipped to the same bound are counted together when computing the mode.
        (
            [repairs.clip_lower(1), repairs.impute_mode],
            [-2, -1, 0, 5, 5, None],
            [1, 1, 1, 5, 5, 1],
        ),
    ],
)
def test_repair_chains(spark, chain, before, after):
    df = column(spark, before)
    assert [
        row.x for row in repairs.fit_repairs(df, {"x": chain}).apply(df).collect()
    ] == after


def test_high_cardinality_column_is_repaired_without_ranking(spark, monkeypatch):
    rng = np.random.default_rng(1)
    original_summary = FrequencyTable.summary
    ranked_sizes = []
    amounts = rng.lognormal(3, 1, 2000).round(2)
    stars = rng.integers(1, 6, 2000).astype(float)
    rows = [*zip(amounts.tolist(), stars.tolist()), *[(None, None)] * 300]
    df = spark.createDataFrame(rows, "amount double, stars double")
    repair_chains = {
        "stars": [repairs.impute_mode],
        "amount": [repairs.impute_mean, repairs.clamp_to_fences],
    }
    monkeypatch.setattr(
        FrequencyTable,
        "summary",
        lambda self: ranked_sizes.append(self.table.count()) or original_summary(self),
    )
    with settings(spark, {MAX_ROWS_PER_TASK: 100}):
        fitted = repairs.fit_repairs(df, repair_chains)
    assert ranked_sizes == [6]
    imputed = np.append(amounts, [amounts.mean()] * 300)
    for actual, values, n_missing in zip(
        fitted.statistics["amount"], (amounts, imputed), (300, 0), strict=True
    ):
        distinct, counts = np.unique(values, return_counts=True)
        expected = [
            n_missing,
            values.mean(),
            distinct[counts.argmax()],
            *np.quantile(values, [0.25, 0.5, 0.75]),
        ]
        stat_names = ("n_missing", "mean", "mode_value", "q1", "median", "q3")
        assert [actual[name] for name in stat_names] == pytest.approx(
            expected, rel=1e-12
        )
    assert (
        fitted.statistics["stars"][0].mode_value
        == np.bincount(stars.astype(int)).argmax()
    )


def test_with_share_uses_salted_join_for_skewed_group(spark):
    counts_df = spark.range(100).selectExpr(
        "id", "if(id < 80, NULL, id DIV 2) AS shop", "2 AS n"
    )
    with settings(spark, LARGE_DATA_CONF):
        shares_df = with_share(counts_df, "n", ["shop"]).select("id", "share")
        assert "_salt" in physical_plan(shares_df)
        assert_same_rows(
            shares_df, [(i, 1 / 80 if i < 80 else 0.5) for i in range(100)]
        )


def test_fitted_fill_values_apply_to_new_rows(spark):
    schema = "age bigint, price double, size string, blank double"
    train_df = spark.createDataFrame([(1, 1.0, "b", None), (2, 4.0, "B", None)], schema)
    fill_values = fit_fill_values(
        train_df, median=["age"], mean=["price"], mode=["size", "blank"]
    )
    assert fill_values == {"age": 1.5, "price": 2.5, "size": "B", "blank": None}
    assert_same_rows(
        fill_missing(spark.createDataFrame([(None,) * 4], schema), fill_values),
        [(1.5, 2.5, "B", None)],
    )


def test_outlier_capping_and_box_stats_without_group_keys(spark):
    df = column(spark, [1, 2, 3, 10, None])
    assert_same_rows(
        cap_outliers(df, "x"), [(x, -2.75, 9.25) for x in (1.0, 2.0, 3.0, 9.25, None)]
    )
    stats = box_stats(df, "x").first()
    assert (
        stats.median,
        stats.lower_whisker,
        stats.upper_whisker,
        stats.n_outliers,
    ) == (2.5, 1.0, 3.0, 1)


def test_histogram_includes_max_in_last_bin_and_keeps_empty_bins(spark):
    expected = [
        (0, 0.0, 0.1, 1, 10 / 3),
        (1, 0.1, 0.2, 0, 0.0),
        (2, 0.2, 0.3, 2, 20 / 3),
    ]
    assert_same_rows(histogram(column(spark, [0, 0.2, 0.3, None]), "x", 3), expected)


def test_constant_column_has_one_bin_and_null_correlation(spark):
    constant_df = column(spark, [0.1] * 7)
    assert_same_rows(histogram(constant_df, "x", 20), [(0, 0.1, 0.1, 7, None)])
    assert_same_rows(correlation_matrix(constant_df, ["x"]), [("x", "x", 7, None)])


def test_profiles_accept_any_column_names_and_types(spark):
    tables = {
        "t": spark.sql("SELECT 'x' AS `a.b c`, 1 AS value"),
        "numbers only": spark.range(1),
    }
    assert_same_rows(describe_categorical(tables), [("t", "a.b c", 1, 1, "x", 1)])
    assert {row.column_name for row in table_info(tables).collect()} == {
        "a.b c",
        "value",
        "id",
    }


def test_value_counts_can_exclude_nulls(spark):
    df = spark.createDataFrame([("a",), (None,), (None,)], "x string")
    assert_same_rows(value_counts(df, ["x"]), [("x", 1, None, 2), ("x", 2, "a", 1)])
    assert_same_rows(value_counts(df, ["x"], keep_missing=False), [("x", 1, "a", 1)])
