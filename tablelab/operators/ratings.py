"""User-item matrix operations on a long-format ``user``, ``item``, ``rating`` table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.operators.relational import plan_dimension_join


def matrix_sparsity(ratings_df: DataFrame, catalogue_df: DataFrame) -> DataFrame:
    """Return a single row with the rated and total cell counts and the percentage of empty cells.

    A user whose ratings are all null, or all outside the catalogue, still has a row in the matrix.
    """
    items_df = catalogue_df.select("item", F.lit(True).alias("listed"))
    return (
        plan_dimension_join(items_df)(ratings_df, items_df, "item", "left")
        .groupBy("user")
        .agg(F.expr("count_if(listed AND rating IS NOT NULL) AS cells"))
        .selectExpr("count(*) AS n_users", "coalesce(sum(cells), 0) AS rated_cells")
        .withColumn("n_items", catalogue_df.selectExpr("count(*)").scalar())
        .selectExpr(
            "n_users", "n_items", "rated_cells", "n_users * n_items AS total_cells"
        )
        .withColumn(
            "sparsity_percent",
            F.expr("100 * (1 - try_divide(rated_cells, total_cells))"),
        )
    )


def pivot_top_item_ratings(
    ratings_df: DataFrame, catalogue_df: DataFrame, num_items: int
) -> DataFrame:
    """Return each user's ``n_rated`` and their ratings of the most rated items, as ``rating_1``, ``rating_2``, etc."""
    items_df = catalogue_df.select("item")
    matched_df = plan_dimension_join(items_df)(
        ratings_df, items_df, "item", "left_semi"
    )
    popularity_df = matched_df.groupBy("item").count().orderBy(F.desc("count"), "item")
    top_items = [row.item for row in popularity_df.take(num_items)]
    top_items += [None] * (num_items - len(top_items))
    return matched_df.groupBy("user").agg(
        F.count("*").alias("n_rated"),
        *(
            F.max(F.when(F.col("item") == item, F.col("rating"))).alias(
                f"rating_{rank}"
            )
            for rank, item in enumerate(top_items, start=1)
        ),
    )
