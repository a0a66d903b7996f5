from pyspark.sql import functions as F

from tablelab.llm.frames import lookup_join
from tablelab.llm.workers import BoundedCache, apply_text_udf
from tests.support import LARGE_DATA_CONF, assert_same_rows, settings


def test_lookup_join_is_null_safe_and_keeps_unmatched_rows(spark, any_size):
    df = spark.createDataFrame(
        [(1, "a"), (2, None), (3, "b"), (None, "a"), (1, "a")], "id long, _key string"
    )
    lookup_df = spark.createDataFrame(
        [("a", 10), (None, 20), ("unused", 30)], "name string, value int"
    )
    joined_df = lookup_join(df, lookup_df, {"name": "_key"}, "id", "entry").select(
        "id", "_key", "entry.value"
    )
    assert_same_rows(
        joined_df,
        [(1, "a", 10), (1, "a", 10), (2, None, 20), (3, "b", None), (None, "a", 10)],
    )


def test_lookup_join_spreads_skewed_key_across_partitions(spark):
    df = spark.range(30_000).withColumn("key", F.expr("if(id % 3 = 0, -1, id % 1000)"))
    lookup_df = spark.range(-1, 1000).selectExpr("id AS key", "id AS value")
    no_aqe_conf = LARGE_DATA_CONF | {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": 32,
    }
    with settings(spark, no_aqe_conf):
        joined_df = lookup_join(df, lookup_df, {"key": "key"}, "id", "entry")
        partition_sizes = (
            joined_df.groupBy(F.spark_partition_id()).agg(F.count("entry")).collect()
        )
    assert (
        sum(size for _, size in partition_sizes) == 30_000
        and max(size for _, size in partition_sizes) < 3000
    )


def test_invalid_utf8_reaches_udf_as_replacement_characters(spark):
    invalid_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert (
        invalid_df.select(apply_text_udf(ascii, "string", "text")).first()[0]
        == r"'a\ufffdb'"
    )


def test_cache_size_stays_bounded():
    cache = BoundedCache(str.upper, capacity=3)
    assert [cache[key] for key in ["a", "b", "c", "d", "e" * 99]] == [
        "A",
        "B",
        "C",
        "D",
        "E" * 99,
    ]
    assert list(cache) == ["d"]
