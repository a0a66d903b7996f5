"""Anomaly detection by thresholding a score at the expected contamination rate."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.functions.columns import all_not_null
from tablelab.ml.features import FeatureEncoder
from tablelab.ml.isolation import IsolationForest, fit_isolation_forest
from tablelab.operators.quantiles import quantile
from tablelab.sources.outputs import MODEL, OutputFolder
from tablelab.workspace import stage


def flag_anomalies(
    df: DataFrame, raw_score: Column, threshold: float | None
) -> DataFrame:
    """Add ``anomaly_score`` (``raw_score`` minus ``threshold``) and ``flagged`` (1 if that score is negative)."""
    scored_df = df.withColumn("anomaly_score", raw_score - F.lit(threshold))
    return scored_df.withColumn("flagged", F.expr("int(anomaly_score < 0)"))


def _to_feature_vectors(encoder: FeatureEncoder, df: DataFrame) -> DataFrame:
    features = F.concat("numbers", F.col("active").cast("array<double>"))
    return (
        encoder.transform(df).withColumn("features", features).drop("numbers", "active")
    )


@dataclass(frozen=True)
class AnomalyDetector:
    """A fitted feature encoder, isolation forest and score threshold."""

    encoder: FeatureEncoder
    forest: IsolationForest
    threshold: float

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``status``, ``anomaly_score`` and ``flagged``. Rows with a null numeric feature are not scored."""
        is_complete = all_not_null(
            *(scaling.expression() for scaling in self.encoder.scalings)
        )
        status_df = df.withColumn(
            "status", F.when(is_complete, "scored").otherwise("incomplete")
        )
        raw_score = F.when(
            F.expr("status = 'scored'"), self.forest.raw_score("features")
        )
        return flag_anomalies(
            _to_feature_vectors(self.encoder, status_df), raw_score, self.threshold
        ).drop("features")

    def save(self, folder: OutputFolder) -> None:
        encoder_json = self.encoder.save(folder)
        forest_json = self.forest.to_json()
        folder.write_json(
            MODEL,
            {
                "encoder": encoder_json,
                "forest": forest_json,
                "threshold": self.threshold,
            },
        )

    @classmethod
    def load(cls, folder: OutputFolder) -> Self:
        model_json = folder.read_json(MODEL)
        encoder = FeatureEncoder.load(folder, model_json["encoder"])
        return cls(
            encoder,
            IsolationForest.from_json(model_json["forest"]),
            model_json["threshold"],
        )


def fit_anomaly_detector(
    df: DataFrame,
    encoder: FeatureEncoder,
    key: str,
    contamination: float,
    seed: int,
    keep: Sequence[str] = (),
) -> tuple[AnomalyDetector, DataFrame]:
    """Fit a detector that flags the most anomalous ``contamination`` fraction of ``df``.

    Computing the threshold scores every row, so the scores are also returned, with the ``key`` and ``keep`` columns.
    """
    encoded_df = _to_feature_vectors(encoder, df)
    forest = fit_isolation_forest(
        encoded_df, key, "features", len(encoder.scalings), seed
    )
    scored_df = stage(
        encoded_df.select(key, *keep, forest.raw_score("features").alias("_raw"))
    )
    threshold = quantile(scored_df, "_raw", contamination)
    flagged_df = flag_anomalies(scored_df, F.col("_raw"), threshold).drop("_raw")
    return AnomalyDetector(encoder, forest, threshold), flagged_df
