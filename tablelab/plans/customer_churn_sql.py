"""DuckDB reference implementations of the customer churn queries that can be expressed in SQL."""

from tablelab.plans.common_sql import SUBSCRIBERS, indicator_features, scaled_features

AT_RISK_SUBSCRIBERS = f"""
SELECT subscriber_id, monthly_charges, tenure AS tenure_months, churn FROM {SUBSCRIBERS}
WHERE contract = 'Month-to-month' AND monthly_charges > 80 AND tenure < 24
    AND 'No' IN (online_security, tech_support)"""

_FEATURE_ARGS = ("labelled", "labelled", "subscriber_id")

SUBSCRIBER_FEATURES = f"""
WITH labelled AS (SELECT * FROM {SUBSCRIBERS} WHERE churn IS NOT NULL)
SELECT * FROM {scaled_features(*_FEATURE_ARGS, "monthly_charges", "total_charges", "tenure")}
UNION ALL SELECT subscriber_id, 'senior_citizen', senior_citizen FROM labelled
UNION ALL SELECT subscriber_id, 'gender', if(gender = 'Male', 1, 0) FROM labelled
UNION ALL SELECT * EXCLUDE (column_name)
FROM {indicator_features(*_FEATURE_ARGS, "contract", "online_security", "tech_support", skip=1)}"""
