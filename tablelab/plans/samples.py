"""Reproducible random sampling and ordering of the input tables."""

from pyspark.sql import DataFrame, SparkSession

from tablelab.operators import sampling
from tablelab.sources.tables import read_table


def sample_reviews(
    spark: SparkSession, data_dir: str, rows: int = 5, seed: int = 1
) -> DataFrame:
    """Sample reviews for manual inspection. IDs are sampled first to avoid shuffling the text of other reviews."""
    reviews = read_table(spark, data_dir, "reviews").select(
        "review_id", "product_id", "review_text"
    )
    sampled_ids = sampling.sample_rows(
        reviews.select("review_id").distinct(), "review_id", rows, seed
    )
    return reviews.join(sampled_ids, "review_id", "left_semi").distinct()


def sample_orders_fraction(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Sample an exact fraction of the orders without replacement."""
    orders = read_table(spark, data_dir, "shop_orders").select(
        "order_id", "store_id", "sales"
    )
    return sampling.sample_fraction(orders, "order_id", fraction, seed)


def resample_orders_with_replacement(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Draw a bootstrap sample of the orders with the same row count as the table."""
    orders = read_table(spark, data_dir, "shop_orders").select("order_id", "sales")
    return sampling.sample_with_replacement(orders, "order_id", seed)


def shuffle_payments(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Deduplicate payments and assign zero-based row numbers in random order."""
    payments = read_table(spark, data_dir, "card_payments").dropDuplicates(
        ["payment_id"]
    )
    shuffled = sampling.shuffle_rows(payments, "payment_id", seed)
    return shuffled.select("payment_id", "row_no", "amount", "is_fraud")
