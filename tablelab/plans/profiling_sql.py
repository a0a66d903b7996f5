"""The profiling queries in DuckDB SQL."""

from tablelab.plans.common_sql import (
    EMPLOYEES,
    LABELLED_PAYMENTS,
    ORDERS,
    PAYMENTS,
    PURCHASES,
    SUBSCRIBERS,
    cells,
    padded,
    value_counts,
)
from tablelab.sources.schemas import SCHEMAS

_RAW_TABLES = {
    "purchases": PURCHASES,
    "subscribers": SUBSCRIBERS,
    "employees": EMPLOYEES,
    "card_payments": PAYMENTS,
    "shop_orders": ORDERS,
}
_TIMESTAMP_COLUMNS = {
    "shop_orders": "ordered_at",
    "reviews": "posted_at",
    "movie_ratings": "rated_at",
    "ab_observations": "observed_at",
}


def _columns(table: str) -> list[tuple[str, str]]:
    return [tuple(column_ddl.split()[:2]) for column_ddl in SCHEMAS[table].split(",")]


def _unpivot_raw_tables(cast: str, *data_types: str) -> str:
    queries = []
    for table, relation in _RAW_TABLES.items():
        columns = [
            name
            for name, data_type in _columns(table)
            if data_type in data_types and not name.endswith("_id")
        ]
        queries.append(
            f"SELECT '{table}' AS table_name, * FROM {cells(padded(relation), *columns, cast=cast)}"
        )
    return f"({' UNION ALL '.join(queries)})"


NUMERIC_CELLS = _unpivot_raw_tables("DOUBLE", "bigint", "double")
TEXT_CELLS = _unpivot_raw_tables("VARCHAR", "string")

TABLE_INFO = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS column_no, '{data_type}' AS data_type,
        count(*) AS n_rows, {len(_columns(table))} AS n_columns, count({name}) AS n_present FROM {relation}"""
    for table, relation in _RAW_TABLES.items()
    for position, (name, data_type) in enumerate(_columns(table), start=1)
)

MISSING_VALUES = f"""
SELECT table_name, column_name, n_rows - n_present AS n_missing, 100 * n_missing / n_rows AS percent_missing,
    sum(n_missing) OVER (PARTITION BY table_name)::BIGINT AS table_missing,
    row_number() OVER (PARTITION BY table_name ORDER BY n_missing DESC, column_name)::INT AS rank
FROM ({TABLE_INFO}) WHERE n_present < n_rows"""

NUMERIC_SUMMARY = f"""
SELECT table_name, column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM {NUMERIC_CELLS} GROUP BY ALL"""

CATEGORICAL_SUMMARY = f"""
SELECT table_name, column_name, sum(hits)::BIGINT AS n, count(value) AS n_distinct,
    first(value ORDER BY hits DESC, value) AS top_value, nullif(max(hits), 0) AS top_count
FROM (SELECT *, count(value) AS hits FROM {TEXT_CELLS} GROUP BY ALL) GROUP BY ALL"""


def _floor_to_second(micros: str) -> str:
    return f"make_timestamp(floor({micros} / 1e6)::BIGINT * 1000000)"


TIMESTAMP_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(t) AS n, {_floor_to_second("avg(t)")} AS mean,
        {_floor_to_second("min(t)")} AS min_value, {_floor_to_second("quantile_cont(t, 0.25)")} AS q1,
        {_floor_to_second("quantile_cont(t, 0.5)")} AS median, {_floor_to_second("quantile_cont(t, 0.75)")} AS q3,
        {_floor_to_second("max(t)")} AS max_value
    FROM (SELECT epoch_us({column}) AS t FROM {table})"""
    for table, column in _TIMESTAMP_COLUMNS.items()
)

VALUE_COUNTS = value_counts("purchases", "gender", "product_category", "city")

_CATEGORICAL_COLUMNS = (
    "department",
    "job_role",
    "education",
    "business_travel",
    "gender",
    "marital_status",
)

EMPLOYEE_DISTINCT_VALUES = f"SELECT DISTINCT * FROM {cells('employees', *_CATEGORICAL_COLUMNS, cast='VARCHAR')} WHERE value IS NOT NULL"

COLUMN_STATS = f"""
SELECT column_name, avg(value) AS mean, first(value ORDER BY hits DESC, value) AS mode_value,
    quantile_cont(value, 0.01) AS p01, quantile_cont(value, 0.05) AS p05, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99
FROM (
    SELECT *, count(value) OVER (PARTITION BY column_name, value) AS hits
    FROM {cells(padded(ORDERS), "sales", "profit", "units_sold", "customer_age")}
) GROUP BY ALL"""

CLASS_BALANCE = f"""
WITH classes AS (
    SELECT 'subscribers' AS table_name, churn AS label, ['No Churn', 'Churn'][churn + 1] AS label_name FROM subscribers
    UNION ALL SELECT 'employees', churn, ['No Churn', 'Churn'][churn + 1] FROM employees
    UNION ALL SELECT 'card_payments', is_fraud, ['Legitimate', 'Fraud'][is_fraud + 1] FROM {LABELLED_PAYMENTS}
)
SELECT *, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share
FROM classes WHERE label IS NOT NULL GROUP BY table_name, label, label_name"""
