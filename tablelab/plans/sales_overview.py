"""Build the sales dashboard tables: order totals, distributions and correlations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.dates import to_calendar_date, year_month
from tablelab.operators import profile
from tablelab.operators.distributions import box_stats, correlation_matrix, histogram
from tablelab.operators.relational import group_totals, with_share
from tablelab.operators.sampling import sample_per_group
from tablelab.sources.outputs import OutputFolder
from tablelab.sources.tables import read_table

ORDER_MEASURES = ("sales", "profit", "units_sold", "customer_age")
HISTOGRAM_BINS = 50
SCATTER_POINTS_PER_CATEGORY = 500
SCATTER_SEED = 42


def _compute_sales_totals(orders: DataFrame) -> DataFrame:
    unpivoted_df = orders.withColumn("month", year_month("ordered_at")).unpivot(
        "sales", ["month", "product_category", "region"], "dimension", "member"
    )
    totals = group_totals(unpivoted_df, ["dimension", "member"], "sales").drop("n")
    return with_share(totals, "total", ["dimension"]).withColumnRenamed(
        "total", "total_sales"
    )


def _compute_histogram(orders: DataFrame) -> DataFrame:
    return histogram(orders, "sales", HISTOGRAM_BINS).drop("density")


def _compute_box_stats(orders: DataFrame) -> DataFrame:
    group_keys = F.expr(
        "stack(2, 'all', 'all', 'category', product_category) AS (scope, group_name)"
    )
    stacked_df = orders.select(group_keys, "sales").filter("group_name IS NOT NULL")
    return box_stats(stacked_df, "sales", ["scope", "group_name"]).drop(
        "mean", "std", "min_value", "max_value"
    )


def _sample_scatter_points(orders: DataFrame) -> DataFrame:
    non_null_df = orders.dropna(subset=["product_category", "sales", "profit"])
    return non_null_df.select(
        "order_id", "product_category", "region", "sales", "profit"
    )


def sales_exploration_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all dashboard tables and return total sales and sales share by month, category and region."""
    orders = read_table(spark, data_dir, "shop_orders")
    tables_to_profile = {"shop_orders": orders.drop("order_id", "store_id")}
    return OutputFolder(spark, output_dir).write_all(
        totals=lambda: _compute_sales_totals(orders).orderBy("dimension", "member"),
        column_types=lambda: profile.table_info({"shop_orders": orders}),
        numeric_summary=lambda: profile.describe_numeric(tables_to_profile),
        text_summary=lambda: profile.describe_categorical(tables_to_profile),
        time_summary=lambda: profile.describe_timestamps(tables_to_profile),
        sales_histogram=lambda: _compute_histogram(orders),
        sales_box_stats=lambda: _compute_box_stats(orders),
        sales_profit_points=lambda: _sample_scatter_points(orders),
        correlations=lambda: correlation_matrix(orders, ORDER_MEASURES),
    )["totals"]


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and total sales per calendar month, in chronological order."""
    month = F.trunc(to_calendar_date("ordered_at"), "month")
    orders = read_table(spark, data_dir, "shop_orders").withColumn("month", month)
    totals = group_totals(orders, ["month"], "sales").orderBy("month")
    return totals.select(year_month("month"), "n", "total").toDF(
        "year_month", "n_orders", "total_sales"
    )


def sales_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of order values with 50 equal-width bins."""
    return _compute_histogram(read_table(spark, data_dir, "shop_orders"))


def sales_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of order values, overall and per product category."""
    return _compute_box_stats(read_table(spark, data_dir, "shop_orders"))


def sales_profit_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample orders for a sales vs. profit scatter plot, stratified by category so small categories stay visible."""
    points = _sample_scatter_points(read_table(spark, data_dir, "shop_orders"))
    return sample_per_group(
        points,
        ["product_category"],
        "order_id",
        SCATTER_POINTS_PER_CATEGORY,
        SCATTER_SEED,
    )


def sales_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between the order measures, excluding nulls pairwise."""
    return correlation_matrix(
        read_table(spark, data_dir, "shop_orders"), ORDER_MEASURES
    )
