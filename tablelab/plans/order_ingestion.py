"""Ingest monthly order deliveries, whose file schemas may differ, and report loaded and rejected data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.numbers import nan_to_null
from tablelab.sources.deliveries import LOADED, REJECTED, Deliveries
from tablelab.sources.outputs import OutputFolder
from tablelab.sources.tables import get_declared_schema

logger = logging.getLogger(__name__)

# Matches the source table's file name so downstream order jobs can use the output folder as their input.
ORDERS_FILE = "shop_orders.parquet"


def order_ingestion_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each delivered file, load the valid deliveries into one table and report the invalid files.

    ``data_dir`` contains one folder per delivery. A missing column or type mismatch in any file rejects
    that whole delivery without affecting the others. Reruns overwrite the output and pick up corrected deliveries.
    """
    deliveries = Deliveries(spark, data_dir, get_declared_schema("shop_orders"))
    orders = deliveries.loaded_rows()
    sales_by_file = orders.groupBy("file").agg(
        F.sum(nan_to_null("sales")).alias("sales")
    )
    sales = sales_by_file.groupBy(deliveries.delivery_of("file")).agg(
        F.sum("sales").alias("total_sales")
    )
    total_sales = F.when(F.col("status") == LOADED, F.zeroifnull("total_sales"))
    delivery_report = OutputFolder(spark, output_dir).write_all(
        **{ORDERS_FILE: lambda: orders.drop("file")},
        faulty_files=deliveries.faulty_files,
        deliveries=lambda: deliveries.verdicts.join(
            sales, "delivery", "left"
        ).withColumn("total_sales", total_sales),
    )["deliveries"]
    if rejected_count := delivery_report.filter(F.col("status") == REJECTED).count():
        logger.warning(
            "%d deliveries were held back; faulty_files says why.", rejected_count
        )
    return delivery_report
