"""Detect card payment fraud with anomaly detection, without using the labels as features."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.columns import all_not_null
from tablelab.ml.anomaly import AnomalyDetector, fit_anomaly_detector, flag_anomalies
from tablelab.ml.features import FeatureSpec
from tablelab.operators import evaluation
from tablelab.operators.cleaning import approx_iqr_bounds
from tablelab.operators.profile import class_distribution
from tablelab.operators.quantiles import quantile
from tablelab.plans.modelling import FRAUD_CLASSES, SEED, class_report, model_folder
from tablelab.sources.outputs import OutputFolder
from tablelab.sources.tables import read_table
from tablelab.workspace import checkpoint, run_concurrently, stage

logger = logging.getLogger(__name__)

SIGNAL_COLUMNS = ("v1", "v2", "v3")
PAYMENT_FEATURES = FeatureSpec(
    scaled=("time_s", "amount", *SIGNAL_COLUMNS), one_hot=("location_type",)
)
FEATURE_COLUMNS = (*PAYMENT_FEATURES.scaled, *PAYMENT_FEATURES.one_hot)


def read_labelled_payments(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Return the ID, label and ``columns`` of the labelled payments, deduplicated."""
    payments = read_table(spark, data_dir, "card_payments").filter(
        "is_fraud IS NOT NULL"
    )
    # Rows sharing an ID are identical. Deduplicating by ID alone would force a sort aggregate for string columns.
    return payments.select("payment_id", "is_fraud", *columns).distinct()


def _fraud_rate(labelled_df: DataFrame) -> float:
    return labelled_df.select(F.avg("is_fraud")).first()[0] or 0.0


def _train(labelled_df: DataFrame) -> tuple[AnomalyDetector, DataFrame]:
    """Fit the anomaly detector, using the labels only to set the contamination rate."""
    complete_df = labelled_df.dropna(subset=SIGNAL_COLUMNS)
    encoder, contamination = run_concurrently(
        labelled_df.sparkSession,
        lambda: PAYMENT_FEATURES.fit(complete_df),
        lambda: _fraud_rate(complete_df),
    )
    return fit_anomaly_detector(
        complete_df, encoder, "payment_id", contamination, SEED, keep=["is_fraud"]
    )


def load_detector(
    data_dir: str,
    output: OutputFolder,
    model_dir: str | None,
    *,
    keep_earlier: bool = False
) -> AnomalyDetector:
    """Load the detector saved in ``model_dir``; see ``model_folder`` for the fallback when there is none."""

    def train() -> AnomalyDetector:
        return _train(
            stage(read_labelled_payments(output.spark, data_dir, *FEATURE_COLUMNS))
        )[0]

    return AnomalyDetector.load(
        model_folder(output, model_dir, train, keep_earlier=keep_earlier)
    )


def score_payments(payments: DataFrame, detector: AnomalyDetector) -> DataFrame:
    """Return the status, anomaly score and flag for each payment in a batch or streaming DataFrame."""
    return detector.predict(payments).select(
        "payment_id", "status", "anomaly_score", "flagged"
    )


def fraud_detection_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and evaluate an isolation forest that flags payments at the observed fraud rate.

    If no labelled payment has all signal columns, no model is trained and nothing is flagged.
    """
    labelled_df = stage(
        read_labelled_payments(spark, data_dir, "merchant_id", *FEATURE_COLUMNS)
    )
    is_complete = all_not_null(*SIGNAL_COLUMNS)
    if labelled_df.filter(is_complete).isEmpty():
        detector, scored = None, flag_anomalies(
            labelled_df.select("payment_id", "is_fraud").limit(0), F.lit(0.0), None
        )
    else:
        detector, scored = _train(labelled_df)
    outcome_counts = checkpoint(
        evaluation.count_outcomes(scored, "is_fraud", "flagged")
    )
    summary = labelled_df.select(
        F.count_if(is_complete).alias("n_scored"),
        F.count_if(~is_complete).alias("n_set_aside"),
        F.avg(F.when(is_complete, F.col("is_fraud"))).alias("fraud_share"),
        F.lit(detector and detector.threshold).cast("double").alias("threshold"),
    )
    output = OutputFolder(spark, output_dir)
    tables, _ = run_concurrently(
        spark,
        lambda: output.write_all(
            flags=lambda: scored,
            set_aside=lambda: labelled_df.filter(~is_complete),
            training_summary=lambda: summary,
            class_sizes=lambda: class_distribution(scored, "is_fraud"),
            confusion_matrix=lambda: evaluation.confusion_matrix(outcome_counts),
            classification_report=lambda: class_report(outcome_counts, FRAUD_CLASSES),
        ),
        lambda: detector and detector.save(output),
    )
    return tables["flags"]


def fraud_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score unlabelled payments with the saved isolation forest and its threshold.

    Scores and flags are null if there is no saved model and no complete labelled payment to train on.
    """
    output = OutputFolder(spark, output_dir)
    payments = read_table(spark, data_dir, "card_payments")
    unlabelled_df = (
        payments.filter("is_fraud IS NULL")
        .select("payment_id", *FEATURE_COLUMNS)
        .distinct()
    )
    if model_dir or not payments.dropna(subset=["is_fraud", *SIGNAL_COLUMNS]).isEmpty():
        return output.write(
            "scores",
            score_payments(unlabelled_df, load_detector(data_dir, output, model_dir)),
        )
    logger.warning(
        "There is no forest to score with, because no labelled payment is complete. All scores are null."
    )
    status = (
        F.when(all_not_null(*SIGNAL_COLUMNS), "scored")
        .otherwise("incomplete")
        .alias("status")
    )
    return output.write(
        "scores",
        flag_anomalies(unlabelled_df.select("payment_id", status), F.lit(0.0), None),
    )


def payment_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the isolation forest's input in long format, one row per complete labelled payment and feature."""
    complete_df = stage(
        read_labelled_payments(spark, data_dir, *FEATURE_COLUMNS).dropna(
            subset=SIGNAL_COLUMNS
        )
    )
    return (
        PAYMENT_FEATURES.fit(complete_df)
        .long_form(complete_df, ["payment_id"])
        .drop("feature_no")
    )


def contamination_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the largest amounts as a baseline for the model, using the fraud rate as the contamination rate."""
    labelled_df = read_labelled_payments(spark, data_dir, "amount")
    scored = checkpoint(
        labelled_df.selectExpr("payment_id", "is_fraud", "-amount AS raw")
    )
    return flag_anomalies(
        scored, F.col("raw"), quantile(scored, "raw", _fraud_rate(scored))
    ).drop("raw")


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR bounds and outliers for each merchant's payment amounts, using approximate quartiles."""
    payments = read_table(spark, data_dir, "card_payments").dropDuplicates(
        ["payment_id"]
    )
    return approx_iqr_bounds(
        checkpoint(payments.select("merchant_id", "amount")), "amount", ["merchant_id"]
    )
