"""Profile the raw tables: shapes, missing values, summary statistics and value counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.columns import map_values
from tablelab.operators import profile, sketches
from tablelab.operators.quantiles import column_modes, column_statistics
from tablelab.operators.relational import union_all
from tablelab.plans.employee_churn import EMPLOYEE_FEATURES
from tablelab.plans.fraud import read_labelled_payments
from tablelab.plans.modelling import CHURN_CLASSES, FRAUD_CLASSES
from tablelab.plans.purchases import LABEL_COLUMNS
from tablelab.plans.sales_overview import ORDER_MEASURES
from tablelab.sources.tables import read_table

RAW_TABLES = ("purchases", "subscribers", "employees", "card_payments", "shop_orders")
TIMESTAMP_TABLES = ("shop_orders", "reviews", "movie_ratings", "ab_observations")
SUMMARY_QUANTILES = {"p01": 0.01, "p05": 0.05, "median": 0.5, "p95": 0.95, "p99": 0.99}


def _read_tables(
    spark: SparkSession, data_dir: str, table_names: tuple[str, ...] = RAW_TABLES
) -> profile.Tables:
    return {name: read_table(spark, data_dir, name) for name in table_names}


def _drop_id_columns(tables: profile.Tables) -> profile.Tables:
    return {
        name: df.drop(*(c for c in df.columns if c.endswith("_id")))
        for name, df in tables.items()
    }


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape of each raw table and the data type and non-null count of each column."""
    return profile.table_info(_read_tables(spark, data_dir))


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values per column of the raw tables, ranked from most to least missing."""
    return profile.missing_report(table_info(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, standard deviation, range and exact quartiles for each non-ID numeric column."""
    return profile.describe_numeric(_drop_id_columns(_read_tables(spark, data_dir)))


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, range and approximate quartiles (within 0.1% rank error) for each non-ID numeric column."""
    return sketches.approx_describe_numeric(
        _drop_id_columns(_read_tables(spark, data_dir))
    )


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, distinct count and most frequent value for each string column in the raw tables."""
    return profile.describe_categorical(_read_tables(spark, data_dir))


def approx_describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count and most frequent value of each string column in the raw tables."""
    return sketches.approx_describe_categorical(_read_tables(spark, data_dir))


def describe_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, range and quartiles for each timestamp column."""
    return profile.describe_timestamps(_read_tables(spark, data_dir, TIMESTAMP_TABLES))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked value counts for the categorical columns of the raw purchases, including nulls."""
    return profile.value_counts(read_table(spark, data_dir, "purchases"), LABEL_COLUMNS)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of each categorical employee column."""
    return profile.distinct_values(
        read_table(spark, data_dir, "employees"), EMPLOYEE_FEATURES.one_hot
    )


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, mode, median and exact tail quantiles of the order measures."""
    orders = read_table(spark, data_dir, "shop_orders")
    modes = column_modes(orders, ORDER_MEASURES)
    summary = column_statistics(orders, ORDER_MEASURES, SUMMARY_QUANTILES).join(
        modes, "column_name", "left"
    )
    return summary.select("column_name", "mean", "mode_value", *SUMMARY_QUANTILES)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of each class in the three training tables."""
    labels_by_table = {
        "subscribers": read_table(spark, data_dir, "subscribers").selectExpr(
            "churn AS label"
        ),
        "employees": read_table(spark, data_dir, "employees").selectExpr(
            "churn AS label"
        ),
        "card_payments": read_labelled_payments(spark, data_dir).selectExpr(
            "is_fraud AS label"
        ),
    }
    fraud_label, churn_label = (
        map_values("label", classes) for classes in (FRAUD_CLASSES, CHURN_CLASSES)
    )
    label_name = F.when(F.col("table_name") == "card_payments", fraud_label).otherwise(
        churn_label
    )
    distribution = profile.class_distribution(
        union_all(labels_by_table, "table_name"), "label", ["table_name"]
    )
    return distribution.select(
        "table_name", "label", label_name.alias("label_name"), "n", "share"
    )
