"""DuckDB SQL equivalents of the fraud rule evaluation queries."""

from tablelab.plans.common_sql import LABELLED_PAYMENTS, cells, padded

_PREDICTIONS_CTE = f"""
WITH judged AS (SELECT *, is_fraud::INT AS actual, (amount > 150)::INT AS predicted FROM {LABELLED_PAYMENTS})"""


def _class_metrics(
    pos_label: int, precision_alias: str, recall_alias: str, f1_alias: str
) -> str:
    true_positives = (
        f"count(*) FILTER (actual = {pos_label} AND predicted = {pos_label})"
    )
    n_predicted, n_actual = (
        f"count(*) FILTER ({column} = {pos_label})"
        for column in ("predicted", "actual")
    )
    return f"""coalesce({true_positives} / nullif({n_predicted}, 0), 0) AS {precision_alias},
        coalesce({true_positives} / nullif({n_actual}, 0), 0) AS {recall_alias},
        coalesce(2 * {true_positives} / nullif({n_predicted} + {n_actual}, 0), 0) AS {f1_alias}"""


CONFUSION_BY_CHANNEL = f"""{_PREDICTIONS_CTE},
grid AS (SELECT DISTINCT location_type, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted FROM judged)
SELECT location_type, actual, predicted, count(payment_id) AS n
FROM grid LEFT JOIN judged USING (location_type, actual, predicted) WHERE location_type IS NOT NULL GROUP BY ALL"""

METRICS_BY_MERCHANT = f"""{_PREDICTIONS_CTE}
SELECT merchant_id, count(*) AS n, avg((actual = predicted)::INT) AS accuracy,
    {_class_metrics(1, "fraud_precision", "fraud_recall", "fraud_f1")}
FROM judged GROUP BY merchant_id"""

CLASSIFICATION_REPORT = f"""{_PREDICTIONS_CTE},
classes AS (
    SELECT 'Legitimate (0)' AS line, {_class_metrics(0, "p", "r", "f")}, count(*) FILTER (actual = 0) AS n FROM judged
    UNION ALL SELECT 'Fraud (1)', {_class_metrics(1, "p", "r", "f")}, count(*) FILTER (actual = 1) FROM judged
)
SELECT line, p AS precision_value, r AS recall_value, f AS f1_value, n AS support FROM classes
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce(avg((actual = predicted)::INT), 0), count(*) FROM judged
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes
UNION ALL SELECT 'weighted avg', sum(p * n) / greatest(sum(n), 1), sum(r * n) / greatest(sum(n), 1),
    sum(f * n) / greatest(sum(n), 1), sum(n)::BIGINT FROM classes"""

ROC_CURVE = f"""
WITH steps AS (
    SELECT amount, count(*) FILTER (is_fraud = 0) AS neg, count(*) FILTER (is_fraud = 1) AS pos
    FROM {LABELLED_PAYMENTS} GROUP BY amount
), points AS (
    SELECT amount, sum(neg) OVER falling / nullif(sum(neg) OVER (), 0) AS false_positive_rate,
        sum(pos) OVER falling / nullif(sum(pos) OVER (), 0) AS true_positive_rate
    FROM steps WINDOW falling AS (ORDER BY amount DESC)
    QUALIFY row_number() OVER falling = 1 OR lead([neg, pos]) OVER falling IS DISTINCT FROM [neg, pos]
)
SELECT row_number() OVER (ORDER BY amount DESC) AS point_no, amount AS threshold,
    false_positive_rate, true_positive_rate
FROM points
UNION ALL SELECT 0, NULL, 0 / nullif(sum(neg), 0), 0 / nullif(sum(pos), 0) FROM steps"""

# ROC AUC equals the normalised Mann-Whitney U statistic, computed here from mid-ranks.
ROC_AUC_BY_SCORE = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY column_name ORDER BY value NULLS LAST)
        + (count(*) OVER (PARTITION BY column_name, value) - 1) / 2 AS mid_rank
    FROM {cells(padded(LABELLED_PAYMENTS), "time_s", "amount", "v1", "v2", "v3", keep="is_fraud")}
)
SELECT column_name AS score_name, count(value) FILTER (is_fraud = 1) AS n_fraud,
    count(value) FILTER (is_fraud = 0) AS n_legitimate,
    (sum(mid_rank) FILTER (is_fraud = 1 AND value IS NOT NULL) - n_fraud * (n_fraud + 1) / 2)
        / nullif(n_fraud * n_legitimate, 0) AS auc
FROM ranked GROUP BY column_name"""
