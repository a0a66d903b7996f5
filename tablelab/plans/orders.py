"""Order-level transformations: derived columns, imputation, outlier capping, sorting and previews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.columns import array_lookup
from tablelab.functions.dates import (
    to_calendar_date,
    timestamp_text,
    weekday_name,
    year_month,
)
from tablelab.functions.numbers import whole_number
from tablelab.operators.cleaning import cap_outliers, fill_missing, fit_fill_values
from tablelab.operators.ordering import add_row_numbers_asc_desc, top_k
from tablelab.operators.relational import round_numeric, union_all
from tablelab.sources.outputs import OutputFolder
from tablelab.sources.tables import read_table

# Expected demand from Monday to Sunday, relative to a baseline day.
WEEKDAY_FACTORS = (0.9, 1.0, 1.1, 1.05, 1.15, 1.25, 0.85)


def first_orders(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the orders with the lowest IDs as a preview."""
    return read_table(spark, data_dir, "shop_orders").orderBy("order_id").limit(rows)


def top_orders_by_profit(
    spark: SparkSession, data_dir: str, rows: int = 10
) -> DataFrame:
    """Return the top orders ranked by profit, breaking ties by lowest order ID."""
    orders = read_table(spark, data_dir, "shop_orders", where="profit IS NOT NULL")
    return top_k(
        orders.select("order_id", "product_category", "profit"),
        [F.desc("profit"), "order_id"],
        rows,
    )


def orders_sorted_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order's place by value in both directions; missing values come last, ties by id."""
    orders = read_table(spark, data_dir, "shop_orders").select("order_id", "sales")
    return add_row_numbers_asc_desc(
        orders, "sales", "order_id", "place_ascending", "place_descending"
    )


def order_unit_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost, margin and unit price, rounded to two decimals, for orders with non-null sales and profit."""
    complete_orders = read_table(spark, data_dir, "shop_orders").dropna(
        subset=["sales", "profit"]
    )
    metrics = complete_orders.select(
        "order_id",
        F.expr("sales - profit AS cost"),
        F.expr("try_divide(profit, sales) * 100 AS margin_percent"),
        F.expr("try_divide(sales, units_sold) AS unit_price"),
        whole_number("sales").alias("whole_sales"),
    )
    return round_numeric(metrics, places=2)


def order_calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the month, weekday, formatted timestamp, next day and weekday factor for each order."""
    order_date = to_calendar_date("ordered_at")
    calendar_cols = {
        "month_no": F.month(order_date),
        "weekday_no": F.weekday(order_date),
        "weekday_name": weekday_name(order_date),
        "year_month": year_month(order_date),
        "ordered_text": timestamp_text("ordered_at"),
        "next_day": F.date_add(order_date, 1),
        "weekday_factor": array_lookup(WEEKDAY_FACTORS, F.weekday(order_date)),
    }
    return (
        read_table(spark, data_dir, "shop_orders")
        .withColumns(calendar_cols)
        .select("order_id", *calendar_cols)
    )


def order_gap_filling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing values in orders with a per-column strategy and save the fill values for reuse on new rows."""
    orders = read_table(spark, data_dir, "shop_orders")
    fill_values = fit_fill_values(
        orders,
        median=["customer_age"],
        mean=["sales", "profit"],
        mode=["units_sold", "payment_method"],
    )
    fill_values["region"] = "Unknown"
    OutputFolder(spark, output_dir).write_json("fill_values", fill_values)
    null_count = F.expr(" + ".join(f"int({name} IS NULL)" for name in fill_values))
    imputed_df = fill_missing(
        orders.select("order_id", *fill_values, null_count.alias("n_missing")),
        fill_values,
    )
    return imputed_df.withColumn("customer_age", F.col("customer_age").cast("double"))


def order_outlier_capping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each order's sales at the IQR bounds of its product category."""
    orders = read_table(spark, data_dir, "shop_orders").select(
        "order_id", "product_category", "sales"
    )
    return cap_outliers(orders, "sales", ["product_category"]).withColumnRenamed(
        "sales", "capped_sales"
    )


def append_orders_and_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union orders and purchases by column name, tagging each row with its source."""
    orders, purchases = (
        read_table(spark, data_dir, name) for name in ("shop_orders", "purchases")
    )
    sources = {
        "shop_orders": orders.selectExpr(
            "order_id AS record_id", "product_category", "store_id", "sales"
        ),
        "purchases": purchases.selectExpr(
            "transaction_id AS record_id", "product_category", "customer_id", "rating"
        ),
    }
    return union_all(sources, "source")
