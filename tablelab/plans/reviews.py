"""Clean product reviews and score their sentiment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.dates import year_month
from tablelab.functions.text import clean_text, word_count
from tablelab.operators.profile import class_distribution
from tablelab.operators.sentiment import score_sentiment
from tablelab.plans.settings import require_between
from tablelab.sources.outputs import OutputFolder
from tablelab.sources.tables import read_table

# Capped because the phrases are combined into a single regex that every task compiles.
MAX_PHRASES = 10_000

_SCORED_COLUMNS = ("review_id", "cleaned_text", "compound", "sentiment")


def _read_deduplicated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews").dropDuplicates(["review_id"])


def _score_reviews(
    spark: SparkSession, data_dir: str, *, phrase_rules: bool = False
) -> DataFrame:
    """Deduplicate and score the reviews. Both steps group by ``review_id``, so they share one shuffle."""
    lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    reviews = _read_deduplicated_reviews(spark, data_dir)
    return score_sentiment(
        reviews, "review_id", "review_text", lexicon, phrase_rules=phrase_rules
    )


def review_sentiment_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score and label every review, then write the results and the count and share of each label."""
    output = OutputFolder(spark, output_dir)
    scored_df = output.write("scored_reviews", _score_reviews(spark, data_dir))
    output.write("sentiment_distribution", class_distribution(scored_df, "sentiment"))
    return scored_df.select(*_SCORED_COLUMNS)


def review_sentiment_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every review with phrase rules enabled: 'never so', 'least', 'kind of' and idioms."""
    return _score_reviews(spark, data_dir, phrase_rules=True).select(*_SCORED_COLUMNS)


def forum_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the forum reviews with all rules enabled, using the idioms and hedges in ``sentiment_phrases``."""
    phrases = dict(
        read_table(spark, data_dir, "sentiment_phrases")
        .select("phrase", "valence")
        .take(MAX_PHRASES + 1)
    )
    require_between("The number of phrases", len(phrases), 0, MAX_PHRASES)
    reviews = read_table(spark, data_dir, "forum_reviews").dropDuplicates(["review_id"])
    lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    scored_df = score_sentiment(
        reviews, "review_id", "review_text", lexicon, phrase_rules=True, phrases=phrases
    )
    return scored_df.select(*_SCORED_COLUMNS)


def review_text_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each review, strip URLs, mentions, hashtags and punctuation, and count its words."""
    cleaned_df = _read_deduplicated_reviews(spark, data_dir).select(
        "review_id", clean_text("review_text").alias("cleaned_text")
    )
    return cleaned_df.withColumn("n_words", word_count("cleaned_text"))


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each sentiment label across all reviews."""
    return class_distribution(_score_reviews(spark, data_dir), "sentiment")


def product_sentiment_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentiment label counts and the mean compound score per product and month."""
    label_counts = [
        F.count_if(F.col("sentiment") == label).alias(f"n_{label.lower()}")
        for label in ("Positive", "Neutral", "Negative")
    ]
    grouped = _score_reviews(spark, data_dir).groupBy(
        "product_id", year_month("posted_at").alias("year_month")
    )
    return grouped.agg(*label_counts, F.avg("compound").alias("mean_compound"))
