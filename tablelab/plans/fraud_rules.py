"""Evaluate a fixed amount threshold and individual numeric features as fraud classifiers."""

from pyspark.sql import DataFrame, SparkSession

from tablelab.operators import evaluation
from tablelab.plans.fraud import PAYMENT_FEATURES, read_labelled_payments
from tablelab.plans.modelling import FRAUD_CLASSES, class_report

AMOUNT_THRESHOLD = 150


def _count_rule_outcomes(
    spark: SparkSession, data_dir: str, *group_cols: str
) -> DataFrame:
    payments = read_labelled_payments(spark, data_dir, "amount", *group_cols)
    predictions = payments.selectExpr(
        "*", f"int(amount > {AMOUNT_THRESHOLD}) AS predicted"
    )
    return evaluation.count_outcomes(predictions, "is_fraud", "predicted", group_cols)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of the amount threshold rule for each payment channel."""
    outcome_counts = _count_rule_outcomes(spark, data_dir, "location_type")
    return evaluation.confusion_matrix(
        outcome_counts.filter("location_type IS NOT NULL")
    )


def binary_metrics_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy, precision, recall and F1 of the amount threshold rule for each merchant."""
    metrics = evaluation.binary_metrics(
        _count_rule_outcomes(spark, data_dir, "merchant_id")
    )
    return metrics.withColumnsRenamed(
        {name: f"fraud_{name}" for name in ("precision", "recall", "f1")}
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold rule's per-class precision, recall and F1, plus accuracy and macro and weighted averages."""
    return class_report(_count_rule_outcomes(spark, data_dir), FRAUD_CLASSES)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the true and false positive rates across all amount thresholds."""
    curve = evaluation.roc_curve(
        read_labelled_payments(spark, data_dir, "amount"), "is_fraud", ["amount"]
    )
    return curve.drop("column_name")


def roc_auc_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ROC AUC of each numeric payment column used as a fraud score."""
    score_cols = PAYMENT_FEATURES.scaled
    auc_df = evaluation.roc_auc(
        read_labelled_payments(spark, data_dir, *score_cols), "is_fraud", score_cols
    )
    return auc_df.toDF("score_name", "n_fraud", "n_legitimate", "auc")
