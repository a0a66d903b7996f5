"""DuckDB reference implementations of the employee churn queries that can be expressed in SQL."""

from tablelab.plans.common_sql import EMPLOYEES, indicator_features, scaled_features

RISK_RULES = f"""
SELECT employee_id,
    (satisfaction_score < 2)::INT * (monthly_hours > 180)::INT * (last_promotion > 3)::INT AS overworked,
    (salary < 3500)::INT * (years_at_company > 5)::INT AS underpaid, overworked | underpaid AS at_risk,
    CASE WHEN underpaid = 1 THEN 'underpaid' WHEN overworked = 1 THEN 'overworked' ELSE 'none' END AS reason
FROM {EMPLOYEES}"""

_LABEL_CODE_EXPRS = ", ".join(
    f"if({name} IS NULL, NULL, dense_rank() OVER (ORDER BY {name} NULLS LAST) - 1)::INT AS {name}_code"
    for name in ("department", "job_role", "gender")
)

LABEL_CODES = f"SELECT employee_id, {_LABEL_CODE_EXPRS} FROM employees"

_NUMERIC_COLUMNS = [
    "age",
    "years_at_company",
    "monthly_hours",
    "salary",
    "last_promotion",
    "satisfaction_score",
]
_CATEGORICAL_COLUMNS = [
    "department",
    "job_role",
    "education",
    "business_travel",
    "marital_status",
    "gender",
]
_FEATURE_ARGS = ("labelled", "unlabelled", "employee_id")

ALIGNED_FEATURES = f"""
WITH labelled AS (SELECT * FROM {EMPLOYEES} WHERE churn IS NOT NULL),
unlabelled AS (SELECT * FROM {EMPLOYEES} WHERE churn IS NULL),
features AS (
    SELECT *, feature AS column_name FROM {scaled_features(*_FEATURE_ARGS, *_NUMERIC_COLUMNS)}
    UNION ALL SELECT * FROM {indicator_features(*_FEATURE_ARGS, *_CATEGORICAL_COLUMNS)}
)
SELECT employee_id,
    (row_number() OVER (
        PARTITION BY employee_id ORDER BY list_position({_NUMERIC_COLUMNS + _CATEGORICAL_COLUMNS}, column_name), feature
    ) - 1)::INT AS feature_no,
    feature, value
FROM features"""
