"""Streaming inference using the same scoring code and saved models as the batch jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablelab.ml.forest import ForestModel
from tablelab.operators.sentiment import score_sentiment
from tablelab.plans.customer_churn import score_unlabelled_subscribers, load_churn_model
from tablelab.plans.employee_churn import score_open_employees, train_churn_forest
from tablelab.plans.fraud import score_payments, load_detector
from tablelab.plans.modelling import model_folder
from tablelab.sources.outputs import OutputFolder
from tablelab.sources.tables import read_table, stream_table
from tablelab.streaming.copies import deduplicate_stream
from tablelab.streaming.sinks import BatchedTable, append_stream, cached

_SUBMISSION_SCHEMA = "review_id bigint, product_id bigint, posted_at timestamp_ntz"
_CHURN_RISK_SCHEMA = "employee_id bigint, churn_probability double, predicted int"


def fraud_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate incoming payments and score them with the saved anomaly model."""
    output = OutputFolder(spark, output_dir)
    detector = load_detector(data_dir, output, model_dir, keep_earlier=True)
    payments = deduplicate_stream(
        stream_table(spark, data_dir, "card_payments", files_per_batch, output),
        "payment_id",
    )
    return append_stream(score_payments(payments, detector), output, "verdicts")


def customer_churn_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score incoming unlabelled subscribers with the saved churn model."""
    output = OutputFolder(spark, output_dir)
    model = load_churn_model(data_dir, output, model_dir, keep_earlier=True)
    subscribers = stream_table(spark, data_dir, "subscribers", files_per_batch, output)
    return append_stream(
        score_unlabelled_subscribers(subscribers, model), output, "streamed_scores"
    )


def employee_churn_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score incoming unlabelled employees with the saved forest model.

    The trees are broadcast once for all micro-batches. Raises if there is no saved model and no training data.
    """
    output = OutputFolder(spark, output_dir)
    train = partial(train_churn_forest, spark, data_dir)
    forest = ForestModel.load(model_folder(output, model_dir, train, keep_earlier=True))
    scores_table = BatchedTable(output, "streamed_scores", _CHURN_RISK_SCHEMA)

    def write_batch(employees: DataFrame, batch_id: int) -> None:
        scores_table.append(score_open_employees(employees, forest), batch_id)

    scores_table.feed(
        stream_table(spark, data_dir, "employees", files_per_batch, output), write_batch
    )
    return scores_table.read().drop("batch")


def review_sentiment_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate incoming reviews and label their sentiment, quarantining those without text."""
    output = OutputFolder(spark, output_dir)
    lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    labels_table = BatchedTable(
        output, "labels", f"{_SUBMISSION_SCHEMA}, compound double, sentiment string"
    )
    quarantine_table = BatchedTable(output, "set_aside", _SUBMISSION_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as reviews:
            scored = score_sentiment(
                reviews.filter("review_text != ''"), "review_id", "review_text", lexicon
            )
            labels_table.append(scored.drop("review_text", "cleaned_text"), batch_id)
            quarantine_table.append(
                reviews.filter("coalesce(review_text, '') = ''").drop("review_text"),
                batch_id,
            )

    review_stream = stream_table(spark, data_dir, "reviews", files_per_batch, output)
    labels_table.feed(deduplicate_stream(review_stream, "review_id"), write_batch)
    return labels_table.read().drop("batch")
