"""Scoring input validation in DuckDB SQL."""

from tablelab.plans.common_sql import EMPLOYEES, PAYMENTS, SUBSCRIBERS


def _validation_sql(
    name: str, source: str, key: str, label: str, categorical_cols: str, **ranges: str
) -> str:
    unseen_template = "IS NOT NULL AND {0} NOT IN (SELECT {0} FROM {1} WHERE {2} IS NOT NULL AND {0} IS NOT NULL)"
    predicates_by_reason = {
        "missing": dict.fromkeys([*ranges, *categorical_cols.split()], "IS NULL"),
        "out_of_range": {
            column: f"NOT BETWEEN {bounds}" for column, bounds in ranges.items()
        },
        "unseen": {
            column: unseen_template.format(column, source, label)
            for column in categorical_cols.split()
        },
    }
    reason_exprs = (
        " || ".join(
            f"if({column} {predicate}, ['{column}'], [])"
            for column, predicate in sorted(predicates.items())
        )
        + f" AS {reason}"
        for reason, predicates in predicates_by_reason.items()
    )
    return f"""
SELECT '{name}' AS table_name, {key} AS record_id, {", ".join(reason_exprs)}
FROM (SELECT DISTINCT * FROM {source} WHERE {label} IS NULL)"""


_SUBSCRIBER_CHECKS = _validation_sql(
    "subscribers",
    SUBSCRIBERS,
    "subscriber_id",
    "churn",
    "contract online_security tech_support gender",
    monthly_charges="10 AND 150",
    tenure="1 AND 72",
)
_EMPLOYEE_CHECKS = _validation_sql(
    "employees",
    EMPLOYEES,
    "employee_id",
    "churn",
    "department job_role education business_travel gender marital_status",
    age="20 AND 65",
    years_at_company="0 AND 30",
    monthly_hours="120 AND 220",
    salary="2000 AND 10000",
    last_promotion="0 AND 10",
    satisfaction_score="1 AND 5",
)
_PAYMENT_RANGES = {
    "amount": "1 AND 500",
    **dict.fromkeys(("v1", "v2", "v3"), "-5 AND 5"),
}
_PAYMENT_CHECKS = _validation_sql(
    "card_payments",
    PAYMENTS,
    "payment_id",
    "is_fraud",
    "location_type",
    **_PAYMENT_RANGES,
)

INPUT_CHECKS = f"""
SELECT *, len(missing || out_of_range || unseen) = 0 AS accepted
FROM ({_SUBSCRIBER_CHECKS} UNION ALL {_EMPLOYEE_CHECKS} UNION ALL {_PAYMENT_CHECKS})"""
