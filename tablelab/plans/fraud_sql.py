"""DuckDB SQL equivalents of the fraud detection queries that can be expressed in SQL."""

from tablelab.plans.common_sql import (
    LABELLED_PAYMENTS,
    indicator_features,
    scaled_features,
)

_FEATURE_ARGS = ("complete", "complete", "payment_id")

PAYMENT_FEATURES = f"""
WITH complete AS (SELECT * FROM {LABELLED_PAYMENTS} WHERE v1 + v2 + v3 IS NOT NULL)
SELECT * FROM {scaled_features(*_FEATURE_ARGS, "time_s", "amount", "v1", "v2", "v3")}
UNION ALL SELECT * EXCLUDE (column_name) FROM {indicator_features(*_FEATURE_ARGS, "location_type")}"""

CONTAMINATION_FLAGS = f"""
WITH placed AS (
    SELECT *, -amount AS raw, row_number() OVER (ORDER BY -amount) - 1 AS place,
        coalesce(lead(-amount) OVER (ORDER BY -amount), -amount) AS next_raw,
        avg(is_fraud) OVER () * (count(*) OVER () - 1) AS wanted
    FROM {LABELLED_PAYMENTS}
), cut AS (
    SELECT raw + (next_raw - raw) * (wanted - place) AS threshold FROM placed WHERE place = floor(wanted)
)
SELECT payment_id, is_fraud, raw - (SELECT threshold FROM cut) AS anomaly_score,
    (raw < (SELECT threshold FROM cut))::INT AS flagged
FROM placed"""
