"""Compute item-item movie similarities from the rating log and generate recommendations."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.operators.ratings import matrix_sparsity, pivot_top_item_ratings
from tablelab.operators.recommend import Recommender
from tablelab.operators.relational import (
    plan_dimension_join,
    partition_change_log,
    latest_per_key,
    version_sort_key,
)
from tablelab.operators.similarity import approx_item_similarity, item_similarity
from tablelab.sources.outputs import OutputFolder
from tablelab.sources.tables import read_table
from tablelab.workspace import checkpoint

RATING_KEY = ("user_id", "movie_id")
VERSION_COLUMNS = ("rated_at", "rating_id")
SIMILARITIES_TABLE = "movie_similarities"
RECOMMENDATIONS_PER_REQUEST = 7
MIN_LIKE_RATING = 4

# Midpoint between a similarity of 0.1, which should be included, and 0.05, which should be excluded.
SIMILARITY_THRESHOLD = 0.075

_MOVIE_PAIR_RENAMES = {"item_a": "movie_a", "item_b": "movie_b"}


@dataclass(frozen=True)
class RatingLog:
    """The movie catalogue and the latest record per user and movie, with the column names the operators expect."""

    last_writes: DataFrame
    catalogue: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, *, reused: bool = False) -> Self:
        """Read and deduplicate the rating log. Set ``reused`` to checkpoint the result for repeated reads."""
        rating_log = read_table(spark, data_dir, "movie_ratings")
        latest = latest_per_key(rating_log, RATING_KEY, VERSION_COLUMNS)
        records = latest.selectExpr("user_id AS user", "movie_id AS item", "rating")
        return cls(
            checkpoint(records) if reused else records, read_catalogue(spark, data_dir)
        )

    @property
    def ratings(self) -> DataFrame:
        """The latest records, excluding deleted (null) ratings."""
        return self.last_writes.filter("rating IS NOT NULL")

    def similarities(self) -> DataFrame:
        return item_similarity(self.ratings, self.catalogue).withColumnsRenamed(
            _MOVIE_PAIR_RENAMES
        )

    def sparsity(self) -> DataFrame:
        return matrix_sparsity(self.last_writes, self.catalogue).withColumnRenamed(
            "n_items", "n_movies"
        )


def read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movie catalogue with columns ``item`` and ``title``."""
    return read_table(spark, data_dir, "movies").withColumnRenamed("movie_id", "item")


def build_movie_recommender(
    similarities: DataFrame, catalogue: DataFrame
) -> Recommender:
    """Build a recommender from newly computed or saved movie similarities."""
    item_pair_renames = {
        movie_col: item_col for item_col, movie_col in _MOVIE_PAIR_RENAMES.items()
    }
    return Recommender(similarities.withColumnsRenamed(item_pair_renames), catalogue)


def movie_recommendation_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_n: int = RECOMMENDATIONS_PER_REQUEST,
) -> DataFrame:
    """Write movie similarities and the top recommendations per request, excluding movies it already likes."""
    rating_log = RatingLog.read(spark, data_dir, reused=True)
    liked_items = read_table(spark, data_dir, "liked_movies").toDF("request", "item")
    output = OutputFolder(spark, output_dir)
    tables = output.write_all(
        **{SIMILARITIES_TABLE: rating_log.similarities}, sparsity=rating_log.sparsity
    )
    recs = build_movie_recommender(
        tables[SIMILARITIES_TABLE], rating_log.catalogue
    ).recommend(liked_items, top_n)
    recs_with_titles = plan_dimension_join(rating_log.catalogue)(
        recs, rating_log.catalogue, "item"
    )
    columns = ("request AS request_id", "rank", "item AS movie_id", "title", "score")
    return output.write("recommendations", recs_with_titles.selectExpr(*columns))


def movie_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cosine similarity of each movie pair with at least one rater in common."""
    return RatingLog.read(spark, data_dir).similarities()


def approx_movie_similarity(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Return movie pairs above the similarity threshold, estimated by sampling the ratings of popular movies."""
    rating_log = RatingLog.read(spark, data_dir)
    estimates = approx_item_similarity(
        rating_log.ratings, rating_log.catalogue, SIMILARITY_THRESHOLD, seed
    )
    return estimates.withColumnsRenamed(_MOVIE_PAIR_RENAMES)


def similar_movies(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` nearest neighbours of each movie in the catalogue."""
    rating_log = RatingLog.read(spark, data_dir)
    neighbours = build_movie_recommender(
        rating_log.similarities(), rating_log.catalogue
    ).similar_items(top_n)
    return neighbours.toDF("movie_id", "rank", "similar_movie_id", "similarity")


def user_recommendations(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Recommend movies to each user based on those they currently rate 4 or higher."""
    rating_log = RatingLog.read(spark, data_dir, reused=True)
    liked_items = rating_log.ratings.filter(
        F.col("rating") >= MIN_LIKE_RATING
    ).withColumnRenamed("user", "request")
    recs = build_movie_recommender(
        rating_log.similarities(), rating_log.catalogue
    ).recommend(liked_items, top_n)
    return recs.toDF("user_id", "rank", "movie_id", "score")


def recommendation_backtest_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, top_n: int = 5
) -> DataFrame:
    """Measure the leave-one-out hit rate, holding out the latest like of each user with at least two likes."""
    catalogue = read_catalogue(spark, data_dir).select("item")
    log = read_table(spark, data_dir, "movie_ratings").withColumnsRenamed(
        {"user_id": "user", "movie_id": "item"}
    )
    changes = log.select(
        "user",
        "item",
        "rating",
        version_sort_key(log, VERSION_COLUMNS).alias("written"),
    )
    catalogue_changes = plan_dimension_join(catalogue)(
        changes, catalogue, "item", "left_semi"
    )
    partitioned = partition_change_log(
        catalogue_changes, ["user", "item"], ["written"], source=log
    )
    latest = latest_per_key(
        partitioned, ["user", "item"], ["written"], gathered=True
    ).filter("rating IS NOT NULL")
    ratings = checkpoint(_with_holdout_item(latest))
    train_df = ratings.filter("NOT item <=> hidden")
    holdout_df = ratings.filter("item = hidden")
    recommender = Recommender(
        item_similarity(train_df.drop("hidden"), catalogue), catalogue
    )
    likes = train_df.filter(
        f"rating >= {MIN_LIKE_RATING} AND hidden IS NOT NULL"
    ).withColumnRenamed("user", "request")
    results = recommender.backtest(
        likes, holdout_df.withColumnRenamed("user", "request"), top_n
    )
    output = OutputFolder(spark, output_dir)
    backtest_df = output.write(
        "backtest", results.toDF("user_id", "hidden_movie_id", "score", "hit_rank")
    )
    metrics = (
        "count(*) AS n_users",
        "count(hit_rank) AS n_hits",
        "try_divide(count(hit_rank), count(*)) AS hit_rate",
    )
    output.write("hit_rate", backtest_df.selectExpr(*metrics))
    return backtest_df


def _with_holdout_item(ratings: DataFrame) -> DataFrame:
    """Add each user's holdout item as ``hidden``: their latest like by ``written``, if they have at least two.

    The input holds only current ratings of catalogue items, so each user's window is bounded by the catalogue size.
    """
    liked_at = F.when(F.col("rating") >= MIN_LIKE_RATING, F.col("written"))
    history = ratings.select("user", "item", "rating", liked_at.alias("liked_at"))
    window = Window.partitionBy("user")
    eligible = F.isnotnull("user") & (F.count("liked_at").over(window) > 1)
    return history.withColumn(
        "hidden", F.when(eligible, F.max_by("item", "liked_at").over(window))
    ).drop("liked_at")


def rating_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparsity of the user-movie rating matrix."""
    return RatingLog.read(spark, data_dir).sparsity()


def ratings_matrix(spark: SparkSession, data_dir: str, columns: int = 5) -> DataFrame:
    """Pivot ratings to one row per user, with a column for each of the most rated movies."""
    rating_log = RatingLog.read(spark, data_dir, reused=True)
    return pivot_top_item_ratings(
        rating_log.ratings, rating_log.catalogue, columns
    ).withColumnRenamed("user", "user_id")
