"""Streaming jobs that update ratings and recommendations as rating events and liked movies arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.operators.relational import plan_dimension_join, latest_per_key
from tablelab.plans import movies
from tablelab.sources.outputs import OutputFolder
from tablelab.sources.tables import read_table, stream_table
from tablelab.streaming.sinks import BatchedTable, KeyedTable, cached

_RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz, rating_id bigint"
_RECOMMENDATIONS_SCHEMA = "request_id bigint, rank int, movie_id bigint, score double"


def ratings_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    buckets: int = BatchedTable.buckets,
) -> DataFrame:
    """Upsert the latest rating per user and movie, by event time rather than arrival order.

    A deleted rating is stored as a tombstone, so that an older event cannot restore it. Users are
    hashed into ``buckets``, which are compacted independently; use more for a very large event log.
    """
    batches = BatchedTable(
        OutputFolder(spark, output_dir),
        "ratings",
        _RATINGS_SCHEMA,
        bucket_by="user_id",
        buckets=buckets,
    )
    table = KeyedTable(batches, movies.RATING_KEY, movies.VERSION_COLUMNS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(latest_per_key(batch_df, table.keys, table.version), batch_id)

    batches.feed(
        stream_table(spark, data_dir, "movie_ratings", files_per_batch, batches.output),
        write_batch,
    )
    return table.read().filter("rating IS NOT NULL")


def _load_or_compute_similarities(
    data_dir: str, output: OutputFolder, model_dir: str | None
) -> DataFrame:
    if model_dir:
        return OutputFolder(output.spark, model_dir).read(movies.SIMILARITIES_TABLE)
    if output.completed(movies.SIMILARITIES_TABLE):
        return output.read(movies.SIMILARITIES_TABLE)
    return output.write(
        movies.SIMILARITIES_TABLE, movies.movie_similarity(output.spark, data_dir)
    )


def movie_recommendation_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Generate recommendations for each request, and refresh them when more of its liked movies arrive.

    Similarities are loaded from the recommendation job's output in ``model_dir``. If it is not set,
    they are computed and saved on the first run.
    """
    output = OutputFolder(spark, output_dir)
    top_n = movies.RECOMMENDATIONS_PER_REQUEST
    catalogue = movies.read_catalogue(spark, data_dir).select("item")
    recommender = movies.build_movie_recommender(
        _load_or_compute_similarities(data_dir, output, model_dir), catalogue
    )
    table = KeyedTable(
        BatchedTable(output, "answers", _RECOMMENDATIONS_SCHEMA), ["request_id", "rank"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as requests:
            recommendations = recommender.recommend(
                requests.selectExpr("request", "explode(items) AS item"), top_n
            )
            # Write every rank, padding with nulls, so that a shorter list overwrites stale trailing ranks.
            ranks = requests.selectExpr(
                "request", f"explode(sequence(1, {top_n})) AS rank"
            )
            padded = ranks.join(recommendations, ["request", "rank"], "left")
            table.upsert(
                padded.toDF("request_id", "rank", "movie_id", "score"), batch_id
            )

    likes = stream_table(spark, data_dir, "liked_movies", files_per_batch, output).toDF(
        "request", "item"
    )
    join = plan_dimension_join(catalogue)
    key_counts = (
        None
        if join.small
        else read_table(spark, data_dir, "liked_movies").selectExpr(
            "movie_id item", "1 n"
        )
    )
    # Keep only catalogue movies, which bounds the state per request however many likes it sends.
    valid_likes = join(likes, catalogue, "item", key_counts=key_counts)
    table.batches.feed(
        valid_likes.groupBy("request").agg(F.collect_set("item").alias("items")),
        write_batch,
    )
    return table.read().filter("movie_id IS NOT NULL")
