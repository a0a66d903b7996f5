"""Test that samples have exact sizes, match a full sort by random hash and are independent of file layout."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelab.operators import sampling
from tablelab.plans import samples
from tablelab.plans.sales_overview import sales_profit_scatter_points
from tablelab.session import MAX_ROWS_PER_TASK
from tablelab.sources.tables import read_table
from tests.support import (
    LARGE_DATA_CONF,
    add_file,
    assert_same_rows,
    read_rows,
    collect_rows,
    settings,
)

RANDOM_QUERIES = {
    samples.sample_reviews: "reviews",
    samples.sample_orders_fraction: "shop_orders",
    samples.resample_orders_with_replacement: "shop_orders",
    samples.shuffle_payments: "card_payments",
    sales_profit_scatter_points: "shop_orders",
}


def ids(df) -> list[int]:
    return [row.id for row in df.collect()]


@pytest.fixture(scope="module")
def in_draw_order(spark) -> list[int]:
    return ids(spark.range(30_000).orderBy(sampling.random_hash(3, "id")))


@pytest.mark.parametrize("n", [0, 5, 101, 12_345, 30_000, 40_000])
def test_sample_returns_first_n_rows_in_hash_order(spark, in_draw_order, n):
    assert sorted(
        ids(sampling.sample_rows(spark.range(30_000), "id", n, seed=3))
    ) == sorted(in_draw_order[:n])


def test_shuffle_numbers_rows_in_hash_order(spark, in_draw_order):
    shuffled = sampling.shuffle_rows(spark.range(30_000), "id", seed=3)
    assert collect_rows(shuffled.orderBy("row_no")) == [
        (key, row_no) for row_no, key in enumerate(in_draw_order)
    ]


def test_sample_per_group_returns_first_n_rows_in_hash_order(spark, in_draw_order):
    df = spark.range(30_000).withColumn("rare", F.expr("id < 4"))
    expected = [0, 1, 2, 3] + [key for key in in_draw_order if key >= 4][:10]
    assert sorted(
        ids(sampling.sample_per_group(df, ["rare"], "id", 10, seed=3))
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("rows", "wanted"), [(0, 0), (5, 0), (15, 2), (25, 2), (26, 3), (35, 4)]
)
def test_sample_size_rounds_half_to_even(spark, rows, wanted):
    assert (
        sampling.sample_fraction(spark.range(rows), "id", 0.1, seed=1).count() == wanted
    )


def test_different_seeds_produce_different_samples(spark):
    first, second = (
        set(ids(sampling.sample_fraction(spark.range(2000), "id", 0.1, seed)))
        for seed in (1, 2)
    )
    assert len(first & second) < 50


def test_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="unique"):
        sampling.sample_fraction(
            spark.range(10).selectExpr("1L AS id"), "id", 0.5, seed=1
        )


@pytest.mark.parametrize(
    "limits",
    [{}, LARGE_DATA_CONF | {MAX_ROWS_PER_TASK: 200}],
    ids=["broadcast", "shuffled"],
)
def test_stratified_split_follows_hash_order_with_many_classes(
    spark, in_draw_order, limits
):
    # Each of the 600 classes has 50 rows and a quota of 12.5 test rows, so the 300 lowest labels get 13.
    expected = [
        [key for key in in_draw_order if key % 600 == label][: 12 + (label < 300)]
        for label in range(600)
    ]
    with settings(spark, limits):
        split = sampling.stratified_split(
            spark.range(30_000).withColumn("label", F.expr("id % 600")),
            "id",
            "label",
            3,
        )
        assert sorted(ids(split.rows.where("split = 'test'"))) == sorted(
            sum(expected, [])
        )


@pytest.mark.parametrize(
    ("sizes", "wanted"),
    [
        ({0: 80, 1: 20}, {0: 20, 1: 5}),
        ({0: 2, 1: 2}, {0: 1, 1: 0}),
        ({0: 7, 1: 3}, {0: 2, 1: 1}),
        ({}, {}),
    ],
)
def test_stratified_split_allocates_rows_by_largest_remainder(spark, sizes, wanted):
    df = spark.createDataFrame(
        list(enumerate(Counter(sizes).elements())), "id bigint, label int"
    )
    classes = sampling.stratified_split(df, "id", "label", seed=1).classes
    assert dict(classes.select("label", "n_test").collect()) == wanted


def test_stratified_split_preserves_class_proportions_and_balances_weights(spark):
    df = spark.range(110).withColumn(
        "label", F.expr("CASE WHEN id < 80 THEN 0 WHEN id < 100 THEN 1 END")
    )
    split = sampling.stratified_split(df, "id", "label", seed=42)
    counts = Counter(collect_rows(split.rows.select("label", "split", "class_weight")))
    assert counts == {
        (0, "train", 0.625): 60,
        (0, "test", 0.625): 20,
        (1, "train", 2.5): 15,
        (1, "test", 2.5): 5,
    }


def test_class_without_training_rows_has_null_weight(spark):
    split = sampling.stratified_split(
        spark.range(1).withColumn("label", F.lit(1)), "id", "label", seed=42
    )
    assert collect_rows(split.rows.select("split", "class_weight")) == [("test", None)]


@pytest.mark.parametrize("query", RANDOM_QUERIES)
def test_results_are_independent_of_row_order_and_file_layout(
    spark, odd_data, empty_data, tmp_path, query
):
    rows = read_rows(odd_data, RANDOM_QUERIES[query])[::-1]
    for part in range(3):
        add_file(tmp_path, RANDOM_QUERIES[query], rows[part::3])
    assert_same_rows(query(spark, str(tmp_path)), query(spark, odd_data), tolerance=0)
    assert query(spark, empty_data).count() == 0


def test_sampled_reviews_are_distinct_and_unchanged(spark, odd_data):
    sample_df = samples.sample_reviews(spark, odd_data)
    assert sample_df.select("review_id").distinct().count() == sample_df.count() == 5
    assert sample_df.subtract(
        read_table(spark, odd_data, "reviews").select(*sample_df.columns)
    ).isEmpty()


def test_sampled_orders_are_uniformly_distributed(spark, medium_data):
    all_ids = sorted(row["order_id"] for row in read_rows(medium_data, "shop_orders"))
    sampled_ids = [
        row.order_id
        for row in samples.sample_orders_fraction(spark, medium_data).collect()
    ]
    quartile_fractions = np.bincount(
        np.searchsorted(all_ids, sampled_ids) * 4 // len(all_ids)
    ) / len(sampled_ids)
    assert len(set(sampled_ids)) == len(sampled_ids) == round(len(all_ids) / 10)
    assert quartile_fractions == pytest.approx(0.25, abs=0.07)


def test_bootstrap_sample_contains_about_two_thirds_of_orders(spark, medium_data):
    orders = read_table(spark, medium_data, "shop_orders").select("order_id", "sales")
    sample_df = samples.resample_orders_with_replacement(spark, medium_data)
    n_orders = orders.count()
    assert sorted(row.draw_no for row in sample_df.collect()) == list(range(n_orders))
    assert 0.60 < sample_df.select("order_id").distinct().count() / n_orders < 0.66
    assert sample_df.drop("draw_no").subtract(orders).isEmpty()


def test_shuffled_order_is_uncorrelated_with_payment_id_and_amount(spark, medium_data):
    shuffled = samples.shuffle_payments(spark, medium_data).toPandas()
    assert shuffled.payment_id.is_unique
    assert sorted(shuffled.row_no) == list(range(len(shuffled)))
    assert shuffled.rank().corr().row_no[["payment_id", "amount"]].abs().max() < 0.07


def test_scatter_points_keep_all_rows_of_small_categories(spark, medium_data):
    valid_df = read_table(spark, medium_data, "shop_orders").dropna(
        subset=["product_category", "sales", "profit"]
    )
    points = sales_profit_scatter_points(spark, medium_data)
    expected = valid_df.groupBy("product_category").agg(F.expr("least(count(*), 500)"))
    assert_same_rows(points.groupBy("product_category").count(), expected)
    assert points.exceptAll(valid_df.select(*points.columns)).isEmpty()
