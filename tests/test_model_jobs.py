"""Test the training jobs, their reports, and batch and streaming scoring with the saved models."""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pytest

from tablelab.ml.features import CATEGORIES
from tablelab.plans import customer_churn, customer_churn_sql, fraud
from tablelab.sources.outputs import MODEL, OutputFolder
from tablelab.sources.tables import SchemaMismatch, read_table
from tablelab.streaming.scoring import (
    customer_churn_scoring_stream,
    employee_churn_scoring_stream,
    fraud_scoring_stream,
)
from tests.support import (
    add_file,
    assert_same_rows,
    connect_duckdb,
    fit_reference_logistic,
    pairwise_auc,
    read_rows,
)


@dataclass
class Run:
    data_dir: str
    output: OutputFolder
    result: pd.DataFrame

    def table(self, name: str) -> pd.DataFrame:
        return pd.DataFrame(read_rows(self.data_dir, name))


def run(spark, job, data_dir: str) -> Run:
    output = OutputFolder(spark)
    return Run(data_dir, output, job(spark, data_dir, output.location).toPandas())


@pytest.fixture(scope="module", params=["odd_data", "medium_data"])
def customers(spark, request) -> Run:
    return run(
        spark, customer_churn.customer_churn_job, request.getfixturevalue(request.param)
    )


@pytest.fixture(scope="module", params=["odd_data", "medium_data"])
def payments(spark, request) -> Run:
    return run(spark, fraud.fraud_detection_job, request.getfixturevalue(request.param))


def subscriber_features(data_dir: str) -> pd.DataFrame:
    long_features = pd.DataFrame(
        connect_duckdb(data_dir).sql(customer_churn_sql.SUBSCRIBER_FEATURES).fetchall()
    )
    return long_features.pivot(index=0, columns=1, values=2)


def assert_reports_match_test_set(job_run: Run) -> None:
    test_set = job_run.result[job_run.result.split == "test"]
    assert len(test_set) == math.ceil(len(job_run.result) / 4)
    assert (job_run.result.predicted == (job_run.result.churn_probability > 0.5)).all()
    expected_matrix = [
        (a, p, ((test_set.churn == a) & (test_set.predicted == p)).sum())
        for a in (0, 1)
        for p in (0, 1)
    ]
    assert_same_rows(job_run.output.read("confusion_matrix"), expected_matrix)
    assert job_run.output.read("metrics").first().accuracy == pytest.approx(
        (test_set.churn == test_set.predicted).mean()
    )
    assert job_run.output.read("classification_report").count() == 5
    class_sizes = job_run.output.read("class_sizes").toPandas().set_index("label")
    assert class_sizes.n_test.to_dict() == test_set.churn.value_counts().to_dict()
    assert class_sizes.share[1] == pytest.approx(job_run.result.churn.mean())


def test_churn_probabilities_match_reference_fit_on_training_set(customers):
    features = subscriber_features(customers.data_dir)
    result = customers.result.set_index("subscriber_id").loc[features.index]
    is_train = result.split == "train"
    *weights, intercept = fit_reference_logistic(
        features[is_train].to_numpy(), result.churn[is_train].to_numpy()
    )
    assert np.allclose(
        result.churn_probability,
        1 / (1 + np.exp(-(features @ weights + intercept))),
        atol=1e-6,
    )
    assert_reports_match_test_set(customers)


def test_coefficients_match_reference_fit_on_all_labelled_rows(spark, customers):
    features = subscriber_features(customers.data_dir)
    labels = customers.result.set_index("subscriber_id").churn[features.index]
    expected = zip(
        [*features.columns, "intercept"],
        fit_reference_logistic(features.to_numpy(), labels.to_numpy()),
    )
    assert_same_rows(
        customer_churn.churn_logistic_coefficients(spark, customers.data_dir),
        list(expected),
        1e-6,
    )


def test_unlabelled_subscribers_are_scored_with_saved_model(spark, customers):
    model = customers.output.read_json(MODEL)
    subscribers = customers.table("subscribers")
    scalings = {entry["column"]: entry for entry in model["encoder"]["scalings"]}
    unlabelled = subscribers[subscribers.churn.isna()].fillna(
        {"tenure": scalings["tenure"]["fill"]}
    )
    unlabelled["total_charges"] = unlabelled.monthly_charges * unlabelled.tenure
    features = [
        (unlabelled[name] - entry["mean"]) / entry["deviation"]
        for name, entry in scalings.items()
    ]
    categories = customers.output.read(CATEGORIES).orderBy("feature_no").collect()
    features += [
        unlabelled[model["encoder"]["categorical"][entry.slot]] == entry.value
        for entry in categories
    ]
    probabilities = 1 / (
        1 + np.exp(-(model["weights"] @ np.array(features, float) + model["intercept"]))
    )
    expected = [
        (key, p, int(p > 0.5), max(p, 1 - p))
        for key, p in zip(unlabelled.subscriber_id, probabilities)
    ]
    model_kwargs = {"model_dir": customers.output.location}
    assert_same_rows(
        customer_churn.customer_churn_scoring(
            spark, customers.data_dir, **model_kwargs
        ),
        expected,
    )
    assert_same_rows(
        customer_churn_scoring_stream(spark, customers.data_dir, files_per_batch=1),
        expected,
    )


def test_flagged_count_equals_fraud_count(payments):
    labelled = (
        payments.table("card_payments")
        .drop_duplicates("payment_id")
        .dropna(subset="is_fraud")
    )
    complete = labelled.dropna(subset=list(fraud.SIGNAL_COLUMNS))
    result = payments.result
    assert sorted(result.payment_id) == sorted(complete.payment_id)
    assert result.flagged.sum() == result.is_fraud.sum()
    assert (result.flagged == (result.anomaly_score < 0)).all()
    assert np.quantile(result.anomaly_score, result.is_fraud.mean()) == pytest.approx(
        0, abs=1e-12
    )
    summary = payments.output.read("training_summary").first()
    assert (
        summary.n_set_aside
        == payments.output.read("set_aside").count()
        == len(labelled) - len(complete)
    )
    assert summary.fraud_share == pytest.approx(complete.is_fraud.mean())


def test_streaming_fraud_scores_match_batch(spark, payments):
    unlabelled_rows = fraud.fraud_scoring(
        spark, payments.data_dir, model_dir=payments.output.location
    ).collect()
    assert {row.status for row in unlabelled_rows} == {"scored", "incomplete"}
    for row in unlabelled_rows:
        assert (
            (row.status == "incomplete")
            == (row.anomaly_score is None)
            == (row.flagged is None)
        )
    train_rows = [
        (row.payment_id, "scored", row.anomaly_score, row.flagged)
        for row in payments.result.itertuples()
    ]
    quarantined_rows = [
        (row.payment_id, "incomplete", None, None)
        for row in payments.output.read("set_aside").collect()
    ]
    assert_same_rows(
        fraud_scoring_stream(spark, payments.data_dir, files_per_batch=1),
        unlabelled_rows + train_rows + quarantined_rows,
    )


def test_detects_fraud_in_held_out_payments(spark, medium_data, tmp_path):
    rows = read_rows(medium_data, "card_payments")
    held_out_labels = {row["payment_id"]: row["is_fraud"] for row in rows[::2]}
    masked_rows = [
        row | {"is_fraud": None} if row["payment_id"] in held_out_labels else row
        for row in rows
    ]
    scores = (
        fraud.fraud_scoring(spark, add_file(tmp_path, "card_payments", masked_rows))
        .toPandas()
        .dropna()
    )
    assert (
        pairwise_auc(scores.payment_id.map(held_out_labels), -scores.anomaly_score)
        >= 0.85
    )


@pytest.mark.parametrize(
    ("job", "types"),
    [
        (fraud.fraud_detection_job, ["bigint", "bigint", "double", "int"]),
    ],
)
def test_forest_job_returns_empty_table_and_saves_no_model_on_empty_input(
    spark, empty_data, job, types
):
    output = OutputFolder(spark)
    result_df = job(spark, empty_data, output.location)
    assert (
        result_df.isEmpty()
        and [dtype for _, dtype in result_df.dtypes] == types
        and not output.completed(MODEL)
    )


def test_fraud_scores_are_null_without_labelled_payments(spark, tmp_path):
    payment = {"merchant_id": 1, "time_s": 0, "amount": 1.0, "v1": 0.0, "v2": 0.0}
    rows = [payment | {"payment_id": 1, "v3": 0.0}, payment | {"payment_id": 2}]
    scores_df = fraud.fraud_scoring(spark, add_file(tmp_path, "card_payments", rows))
    assert_same_rows(
        scores_df, [(1, "scored", None, None), (2, "incomplete", None, None)]
    )


@pytest.mark.parametrize(
    ("job", "table", "column", "scorers"),
    [
        (
            customer_churn.customer_churn_scoring,
            "subscribers",
            "tenure",
            [customer_churn.customer_churn_scoring, customer_churn_scoring_stream],
        ),
        (
            fraud.fraud_scoring,
            "card_payments",
            "v1",
            [fraud.fraud_scoring, fraud_scoring_stream],
        ),
    ],
)
def test_saved_model_raises_schema_mismatch_on_missing_column(
    spark, odd_data, tmp_path, job, table, column, scorers
):
    job(spark, odd_data, str(tmp_path / "model"))
    read_table(spark, odd_data, table).drop(column).write.parquet(
        str(tmp_path / f"{table}.parquet")
    )
    for scorer in scorers:
        with pytest.raises(SchemaMismatch, match=column):
            scorer(spark, str(tmp_path), model_dir=str(tmp_path / "model"))
