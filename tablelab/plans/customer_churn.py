"""Identify subscribers at risk of churn using business rules and logistic regression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.columns import typed_literal
from tablelab.ml.features import FeatureSpec
from tablelab.ml.logistic import LogisticModel, fit_logistic
from tablelab.operators.relational import create_small_table
from tablelab.operators.sampling import StratifiedSplit, stratified_split
from tablelab.plans.modelling import SEED, model_folder, publish_churn_model
from tablelab.sources.outputs import OutputFolder
from tablelab.sources.tables import read_table
from tablelab.workspace import run_concurrently

SUBSCRIBER_FEATURES = FeatureSpec(
    scaled=("monthly_charges", "total_charges", "tenure"),
    fill_gaps=True,
    copied=("senior_citizen",),
    flags={"gender": "Male"},
    one_hot=("contract", "online_security", "tech_support"),
    drop_first=True,
)


def _read_labelled_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers").filter("churn IS NOT NULL")


def _train(spark: SparkSession, data_dir: str) -> tuple[LogisticModel, StratifiedSplit]:
    """Fit the encoder (medians, scaling, categories) on all labelled rows and the model on the training split."""
    labelled_df = _read_labelled_subscribers(spark, data_dir)
    encoder, split = run_concurrently(
        spark,
        lambda: SUBSCRIBER_FEATURES.fit(labelled_df),
        lambda: stratified_split(labelled_df, "subscriber_id", "churn", SEED),
    )
    return fit_logistic(split.train, encoder, "churn"), split


def load_churn_model(
    data_dir: str,
    output: OutputFolder,
    model_dir: str | None,
    *,
    keep_earlier: bool = False
) -> LogisticModel:
    """Load the model that the training job saved in ``model_dir``; see ``model_folder`` for the fallback."""

    def train() -> LogisticModel:
        return _train(output.spark, data_dir)[0]

    return LogisticModel.load(
        model_folder(output, model_dir, train, keep_earlier=keep_earlier)
    )


def score_unlabelled_subscribers(
    subscribers_df: DataFrame, model: LogisticModel
) -> DataFrame:
    """Score the subscribers with no churn label in a batch or streaming DataFrame.

    Their ``total_charges`` is not final, so it is estimated as ``monthly_charges * tenure``.
    """
    median_tenure = next(
        scaling.fill for scaling in model.encoder.scalings if scaling.column == "tenure"
    )
    estimated_total = F.col("monthly_charges") * F.coalesce(
        "tenure", F.lit(median_tenure)
    )
    scored_df = model.predict(
        subscribers_df.filter("churn IS NULL").withColumn(
            "total_charges", estimated_total
        )
    )
    return scored_df.selectExpr(
        "subscriber_id", "probability AS churn_probability", "predicted", "confidence"
    )


def customer_churn_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the logistic churn model, and evaluate it on a 25% holdout set."""
    model, split = _train(spark, data_dir)
    return publish_churn_model(
        OutputFolder(spark, output_dir), model, split, "subscriber_id"
    )


def customer_churn_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score unlabelled subscribers with the saved churn model."""
    output = OutputFolder(spark, output_dir)
    model = load_churn_model(data_dir, output, model_dir)
    return output.write(
        "scores",
        score_unlabelled_subscribers(read_table(spark, data_dir, "subscribers"), model),
    )


def churn_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic churn model on all labelled subscribers and return its intercept and coefficients."""
    labelled_df = _read_labelled_subscribers(spark, data_dir)
    model = fit_logistic(labelled_df, SUBSCRIBER_FEATURES.fit(labelled_df), "churn")
    weights_df = model.encoder.names().select(
        "feature", F.get(typed_literal(model.weights, "array<double>"), "feature_no")
    )
    intercept_rows = [{"feature": "intercept", "coefficient": model.intercept}]
    return create_small_table(
        spark, intercept_rows, "feature string, coefficient double"
    ).union(weights_df)


def subscriber_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn model's features in long format, with one row per labelled subscriber and feature."""
    labelled_df = _read_labelled_subscribers(spark, data_dir)
    return (
        SUBSCRIBER_FEATURES.fit(labelled_df)
        .long_form(labelled_df, ["subscriber_id"])
        .drop("feature_no")
    )


def filter_at_risk_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select campaign targets: new subscribers on expensive monthly plans who lack online security or tech support."""
    return (
        read_table(spark, data_dir, "subscribers", where="tenure < 24")
        .filter("contract = 'Month-to-month' AND monthly_charges > 80")
        .filter("online_security = 'No' OR tech_support = 'No'")
        .selectExpr(
            "subscriber_id", "monthly_charges", "tenure AS tenure_months", "churn"
        )
    )
