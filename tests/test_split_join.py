"""Test joins to a dimension table too large to broadcast: correctness, partition balance and limited replication."""

import pytest
from pyspark.sql import functions as F

from tablelab.ml.features import FeatureSpec
from tablelab.ml.label_codes import fit_label_codes, label_encode
from tablelab.operators.relational import plan_dimension_join, salt_hot_keys
from tablelab.sources.outputs import OutputFolder
from tablelab.streaming.sinks import append_stream
from tablelab.workspace import stage
from tests.support import LARGE_DATA_CONF, assert_same_rows, settings

ROWS, TASKS = 48_000, 24


@pytest.fixture(autouse=True)
def unaided(spark):
    """Disable broadcast joins and adaptive query execution."""
    conf = {
        key: value
        for key, value in LARGE_DATA_CONF.items()
        if "maxRowsPerTask" not in key
    }
    with settings(
        spark,
        conf
        | {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": TASKS,
        },
    ):
        yield


@pytest.fixture
def visits(spark):
    """Return a single-partition DataFrame where a third of the rows share one shop and a quarter have a null shop."""
    shop_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 8 > 2 THEN string(id % 9000) END AS shop"
    return spark.range(ROWS, numPartitions=1).selectExpr(
        "id", shop_expr, "string(id % 5) AS zone"
    )


def as_stream(df):
    staged_df = stage(df)
    return df.sparkSession.readStream.schema(staged_df.schema).parquet(
        staged_df.inputFiles()[0].rpartition("/")[0]
    )


def count_rows_in_largest_task(df) -> int:
    return df.groupBy("task").count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_dimension_join_matches_plain_join(spark, visits, how):
    shops = visits.filter("id % 7 > 0").groupBy("shop").count()
    assert_same_rows(
        plan_dimension_join(shops)(visits, shops, "shop", how),
        visits.join(shops, "shop", how),
    )


def test_salting_replicates_only_hot_keys(visits):
    shops = visits.select("shop").dropna().distinct()
    salted_visits, replicated_shops = salt_hot_keys(visits, shops, ["shop"])
    assert_same_rows(
        replicated_shops.groupBy("shop").count().filter("count > 1"),
        [("hot", 4 * TASKS // 3)],
    )
    assert salted_visits.count() == ROWS


@pytest.mark.parametrize("streaming", [False, True], ids=["batch", "stream"])
def test_encoding_balances_hot_keys_and_nulls_across_partitions(
    spark, visits, streaming
):
    codes = stage(fit_label_codes(visits, ["shop"]))
    encoder = FeatureSpec([], one_hot=["zone", "shop"]).fit(visits)
    input_df = as_stream(visits) if streaming else visits
    encoded_dfs = label_encode(input_df, codes, ["shop"]), encoder.transform(input_df)
    results = (df.withColumn("task", F.spark_partition_id()) for df in encoded_dfs)
    label_df, onehot_df = (
        append_stream(df, OutputFolder(spark), "rows") if streaming else stage(df)
        for df in results
    )
    assert (
        max(count_rows_in_largest_task(label_df), count_rows_in_largest_task(onehot_df))
        < 3 * ROWS / TASKS
    )
    rows = visits.collect()
    code_by_shop = {
        shop: code
        for code, shop in enumerate(sorted({row.shop for row in rows} - {None}))
    }
    assert_same_rows(
        label_df.select("id", "shop_code"),
        [(row.id, code_by_shop.get(row.shop)) for row in rows],
    )
    expected = [
        (row.id, [int(row.zone), code_by_shop.get(row.shop, -6) + 5]) for row in rows
    ]
    assert_same_rows(onehot_df.select("id", "active"), expected)


def test_streaming_join_is_balanced_without_known_hot_keys(spark, visits):
    shops = stage(visits.select("shop").distinct())
    joined = plan_dimension_join(shops)(as_stream(visits), shops, "shop").withColumn(
        "task", F.spark_partition_id()
    )
    output_df = append_stream(joined, OutputFolder(spark), "rows")
    assert (
        output_df.count() == visits.dropna().count()
        and count_rows_in_largest_task(output_df) < 3 * ROWS / TASKS
    )
