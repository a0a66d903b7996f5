"""Streaming aggregations. Late data is always accepted, so there is no watermark; state holds one row per group."""

from pyspark.sql import DataFrame, SparkSession

from tablelab.functions.dates import year_month
from tablelab.operators.relational import group_totals
from tablelab.plans.experiments import EXPERIMENTS
from tablelab.sources.outputs import OutputFolder
from tablelab.sources.tables import stream_table
from tablelab.streaming.sinks import BatchedTable, KeyedTable


def _maintain_aggregate_table(
    aggregated_df: DataFrame, keys: list[str], output: OutputFolder, name: str
) -> DataFrame:
    schema = ", ".join(f"{column} {dtype}" for column, dtype in aggregated_df.dtypes)
    table = KeyedTable(BatchedTable(output, name, schema), keys)
    table.batches.feed(aggregated_df, table.upsert)
    return table.read()


def monthly_sales_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the order count and total sales per month and region, including late-arriving orders."""
    keys = ["year_month", "region"]
    output = OutputFolder(spark, output_dir)
    orders = stream_table(spark, data_dir, "shop_orders", files_per_batch, output)
    totals = group_totals(
        orders.withColumn("year_month", year_month("ordered_at")), keys, "sales"
    )
    return _maintain_aggregate_table(
        totals.toDF(*keys, "n_orders", "total_sales"), keys, output, "monthly_sales"
    )


def ab_test_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each experiment's t-test results as observations arrive."""
    output = OutputFolder(spark, output_dir)
    observations = EXPERIMENTS.measured(
        stream_table(spark, data_dir, "ab_observations", files_per_batch, output)
    )
    results = EXPERIMENTS.verdicts(EXPERIMENTS.arms(observations)).drop(
        "degrees_of_freedom", "winner"
    )
    return _maintain_aggregate_table(results, ["experiment_id"], output, "test_results")
