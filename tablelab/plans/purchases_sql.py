"""The purchase queries in DuckDB SQL."""

from tablelab.plans.common_sql import (
    PURCHASES,
    WHITESPACE,
    box_stats,
    cells,
    correlations,
    histogram,
    value_counts,
)


def _strip(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITESPACE}]+|[{WHITESPACE}]+$', '', 'g')"


def _parse_number(text: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast({_strip(text)} AS DOUBLE)"
    return f"if(regexp_full_match({_strip(text)}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def _parse_amount(text: str) -> str:
    return _parse_number(f"regexp_replace({text}, '[^0-9.]', '', 'g')")


def _parse_timestamp(text: str) -> str:
    pattern = (
        r"\d{4}-\d\d?-\d\d?( \d\d:\d\d:\d\d)?|\d{4}/\d\d?/\d\d?|[A-Za-z]+ \d\d?, \d{4}"
    )
    timestamp = f"try_strptime({_strip(text)}, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y/%m/%d', '%B %d, %Y'])"
    return f"if(regexp_full_match({_strip(text)}, '{pattern}') AND year({timestamp}) > 0, {timestamp}, NULL)"


def _parse_date(text: str) -> str:
    return f"{_parse_timestamp(text)}::DATE"


def _capitalize(text: str) -> str:
    return f"(upper({text}[1]) || lower({text}[2:]))"


def _standardize_gender(text: str) -> str:
    label = _capitalize(_strip(text))
    return f"if({label} IN ('Other', 'Unknown'), 'Not Specified', {label})"


def _standardize_category(text: str) -> str:
    label = _capitalize(_strip(text))
    return f"if({label} = 'N/a', 'Uncategorized', {label})"


def _standardize_city(text: str) -> str:
    tokens = rf"regexp_extract_all({_strip(text)}, '\pL+|\PL+')"
    return f"if({_strip(text)} = '', 'Unknown', array_to_string([{_capitalize('run')} FOR run IN {tokens}], ''))"


_VALID_EMAIL = r"coalesce(regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'), false)"
_NUMERIC_COLUMNS = ("age", "purchase_amount", "items_purchased", "rating")

_STAGES_CTE = f"""
WITH typed AS (
    SELECT * REPLACE (
        {_parse_number("age")} AS age, {_parse_number("items_purchased")} AS items_purchased,
        {_parse_amount("purchase_amount")} AS purchase_amount, {_parse_date("purchase_date")} AS purchase_date)
    FROM (SELECT DISTINCT * FROM {PURCHASES})
), parsed AS (
    SELECT * REPLACE (
        coalesce({_standardize_gender("gender")}, 'None') AS gender, coalesce({_standardize_city("city")}, 'None') AS city,
        coalesce({_standardize_category("product_category")}, 'None') AS product_category)
    FROM typed
), fills AS (
    SELECT median(age) AS age_median, avg(purchase_amount) AS amount_mean,
        (SELECT items_purchased FROM parsed GROUP BY 1 ORDER BY count(items_purchased) DESC, 1 LIMIT 1) AS items_mode,
        (SELECT rating FROM parsed GROUP BY 1 ORDER BY count(rating) DESC, 1 LIMIT 1) AS rating_mode
    FROM parsed
), filled AS (
    SELECT * REPLACE (
        coalesce(age, (SELECT age_median FROM fills)) AS age,
        coalesce(purchase_amount, (SELECT amount_mean FROM fills)) AS purchase_amount,
        coalesce(items_purchased, (SELECT items_mode FROM fills)) AS items_purchased,
        coalesce(rating, (SELECT rating_mode FROM fills)) AS rating)
    FROM parsed
), not_too_old AS (
    SELECT * REPLACE (if(age > 100, median(age) OVER (), age) AS age) FROM filled
), fenced AS (
    SELECT *, quantile_cont(purchase_amount, 0.25) OVER () AS q1, quantile_cont(purchase_amount, 0.75) OVER () AS q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM not_too_old
), cleaned AS (
    SELECT * EXCLUDE (q1, q3, low, high) REPLACE (
            if(age < 18, median(age) OVER (), age) AS age,
            least(greatest(purchase_amount, low), high) AS purchase_amount,
            if(items_purchased < 1, 1, items_purchased) AS items_purchased,
            if({_VALID_EMAIL}, email, 'Invalid/No Email Provided') AS email),
        month(purchase_date)::INT AS purchase_month, dayname(purchase_date) AS purchase_day_of_week
    FROM fenced
), measures AS (
    SELECT 'parsed' AS stage, * FROM {cells("parsed", *_NUMERIC_COLUMNS)}
    UNION ALL SELECT 'cleaned', * FROM {cells("cleaned", *_NUMERIC_COLUMNS)}
)"""

CLEANED_PURCHASES = f"{_STAGES_CTE} SELECT * FROM cleaned"

CLEANING_AUDIT = f"""{_STAGES_CTE}
SELECT (SELECT count(*) FROM purchases) AS rows_in, (SELECT count(*) FROM purchases) - count(*) AS repeats_removed,
    count(*) - count(age) AS ages_filled, count(*) - count(purchase_amount) AS amounts_filled,
    count(*) - count(items_purchased) AS items_filled, count(*) - count(rating) AS ratings_filled,
    (SELECT age_median FROM fills) AS age_median, (SELECT amount_mean FROM fills) AS amount_mean,
    (SELECT items_mode FROM fills) AS items_mode, (SELECT rating_mode FROM fills) AS rating_mode,
    (SELECT count(*) FROM filled WHERE items_purchased < 1) AS items_raised,
    (SELECT count(*) FROM filled WHERE age > 100 OR age < 18) AS ages_replaced,
    (SELECT min(low) FROM fenced) AS amount_lower, (SELECT min(high) FROM fenced) AS amount_upper,
    (SELECT count(*) FROM fenced WHERE purchase_amount NOT BETWEEN low - 1e-9 AND high + 1e-9) AS amounts_clamped,
    count(*) FILTER (NOT {_VALID_EMAIL}) AS emails_masked, count(*) - count(purchase_date) AS dates_missing
FROM parsed"""

HISTOGRAMS_BY_STAGE = f"{_STAGES_CTE} SELECT * EXCLUDE (density) FROM {histogram('measures', 20, 'stage, column_name')}"

_TABLES_BY_STAGE = {
    "raw": PURCHASES,
    "parsed": "typed",
    "standardized": "parsed",
    "filled": "emailed",
    "corrected": "corrected",
    "cleaned": "cleaned",
}
_NULL_COUNTS_BY_STAGE = " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, column_name, replace(lower(found.kind), 'varchar', 'string') AS data_type,
        found.n_rows, found.n_missing
    FROM (UNPIVOT (
        SELECT {{'kind': typeof(min(COLUMNS(*))), 'n_rows': count(*), 'n_missing': count(*) - count(COLUMNS(*))}}
        FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE found)"""
    for stage, table in _TABLES_BY_STAGE.items()
)

COLUMNS_BY_STAGE = f"""{_STAGES_CTE},
emailed AS (SELECT * REPLACE (coalesce(email, 'No Email') AS email) FROM filled),
corrected AS (SELECT * REPLACE (if(items_purchased < 1, 1, items_purchased) AS items_purchased) FROM emailed),
drawn AS (
    SELECT 'filled' AS stage, * FROM {cells("filled", *_NUMERIC_COLUMNS)}
    UNION ALL SELECT 'corrected', * FROM {cells("corrected", *_NUMERIC_COLUMNS)}
), ranges AS (SELECT stage, column_name, min(value) AS min_value, max(value) AS max_value FROM drawn GROUP BY ALL),
bins AS (
    SELECT stage, column_name, list(n ORDER BY bin) AS bin_counts
    FROM {histogram("drawn", 20, "stage, column_name")} GROUP BY ALL
)
SELECT * REPLACE (replace(data_type, 'integer', 'int') AS data_type) FROM ({_NULL_COUNTS_BY_STAGE})
LEFT JOIN ranges USING (stage, column_name) LEFT JOIN bins USING (stage, column_name)"""

BOX_STATS_PER_STAGE = (
    f"{_STAGES_CTE} SELECT * FROM {box_stats('measures', 'stage, column_name')}"
)

CLEANED_CORRELATIONS = (
    f"{_STAGES_CTE} {correlations('cleaned', *_NUMERIC_COLUMNS, 'purchase_month')}"
)

CLEANED_VALUE_COUNTS = _STAGES_CTE + value_counts(
    "cleaned", "gender", "product_category", "city", "purchase_day_of_week"
)

DUPLICATE_REPORT = f"""
SELECT transaction_id, count(*) AS raw_rows, count(DISTINCT whole) AS distinct_rows,
    count(*) - count(DISTINCT whole) AS removed_rows
FROM {PURCHASES} AS whole GROUP BY transaction_id HAVING count(*) > 1"""

TYPE_COERCION = f"""
SELECT column_name, value AS raw_value, count(*) AS n,
    CASE column_name WHEN 'purchase_date' THEN NULL WHEN 'purchase_amount' THEN {_parse_amount("value")}
        ELSE {_parse_number("value")} END AS number_value,
    if(column_name = 'purchase_date', {_parse_date("value")}, NULL) AS date_value
FROM {cells("purchases", "age", "items_purchased", "purchase_amount", "purchase_date", cast="VARCHAR")}
WHERE value IS NOT NULL GROUP BY column_name, value"""

PARSED_TIMESTAMPS = f"""
WITH texts AS (
    SELECT 'purchase_date' AS source, purchase_date AS raw_value FROM purchases
    UNION ALL SELECT 'order_month', strftime(ordered_at, '%Y-%m') FROM shop_orders
), counts AS (
    SELECT source, raw_value, count(*) AS n, {_strip("raw_value")} AS stripped,
        if(regexp_full_match(stripped, '\\d{{4}}-\\d\\d'), stripped || '-1', stripped) AS whole
    FROM texts WHERE raw_value IS NOT NULL GROUP BY source, raw_value
)
SELECT source, raw_value, n, {_parse_timestamp("whole")} AS parsed_at FROM counts"""

CATEGORY_NORMALIZATION = f"""
SELECT column_name, value AS raw_value,
    CASE column_name WHEN 'gender' THEN {_standardize_gender("value")} WHEN 'city' THEN {_standardize_city("value")}
        ELSE {_standardize_category("value")} END AS standard_value,
    count(*) AS n
FROM {cells("purchases", "gender", "product_category", "city", cast="VARCHAR")}
WHERE value IS NOT NULL GROUP BY column_name, value"""

INVALID_EMAILS = f"""
WITH once AS (SELECT DISTINCT * FROM {PURCHASES})
SELECT coalesce(email, 'No Email') AS email, count(*) AS n, count(*) / (SELECT count(*) FROM once) AS share
FROM once WHERE NOT {_VALID_EMAIL} GROUP BY 1"""

_STRING_COLUMNS = (
    "age",
    "gender",
    "product_category",
    "purchase_amount",
    "purchase_date",
    "email",
    "city",
    "items_purchased",
)

PURCHASES_AFTER_CSV = f"""
SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _STRING_COLUMNS)}) FROM {PURCHASES}"""
