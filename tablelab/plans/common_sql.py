"""Shared DuckDB SQL fragments. Each table is registered as a view with the same name."""

from itertools import product


def nan_to_null(table: str, *columns: str) -> str:
    """Build a subquery over ``table`` that replaces NaN with null in ``columns``."""
    # Parquet statistics exclude NaN, which can cause DuckDB to constant-fold isnan() to false.
    replacements = ", ".join(
        f"if({name}::VARCHAR LIKE '%nan', NULL, {name}) AS {name}" for name in columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


ORDERS = nan_to_null("shop_orders", "sales", "profit")
PURCHASES = nan_to_null("purchases", "rating")
SUBSCRIBERS = nan_to_null("subscribers", "total_charges", "tenure")
EMPLOYEES = nan_to_null("employees", "monthly_hours", "salary", "satisfaction_score")
PAYMENTS = nan_to_null("card_payments", "v1", "v2", "v3")
OBSERVATIONS = nan_to_null("ab_observations", "metric_value")
LABELLED_PAYMENTS = f"(SELECT DISTINCT * FROM {PAYMENTS} WHERE is_fraud IS NOT NULL)"

# Unicode whitespace, for use inside a regex character class.
WHITESPACE = r"\t-\r\x{85}\p{Z}"


def padded(source: str) -> str:
    """Append an all-null row to ``source`` so that each column still produces a group when it is empty."""
    return f"(SELECT * FROM {source} UNION ALL BY NAME SELECT NULL AS padding)"


def cells(source: str, *columns: str, keep: str = "", cast: str = "DOUBLE") -> str:
    """Unpivot ``columns`` into ``column_name`` and ``value``, preceded by the ``keep`` columns."""
    select_prefix = f"{keep}, " if keep else ""
    selects = (
        f"SELECT {select_prefix}'{name}' AS column_name, {name}::{cast} AS value FROM {source}"
        for name in columns
    )
    return f"({' UNION ALL '.join(selects)})"


def correlations(source: str, *columns: str) -> str:
    """Build a query for the Pearson correlation of every ordered pair of ``columns``."""
    return " UNION ALL ".join(
        f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n,
            if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS r
        FROM {source} WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
        for a, b in product(columns, repeat=2)
    )


def value_counts(source: str, *columns: str) -> str:
    """Build a query that ranks the values of each string column by frequency."""
    return f"""
        SELECT column_name,
            row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value NULLS LAST) AS rank,
            value, count(*) AS n
        FROM {cells(source, *columns, cast="VARCHAR")} GROUP BY column_name, value"""


def histogram(source: str, bins: int, keys: str, overlay: str = "") -> str:
    """Build an equal-width histogram of ``value`` per ``keys`` group, split by ``overlay`` with shared bin edges."""
    series_keys = f"{keys}, {overlay}" if overlay else keys
    return f"""(
        WITH ranged AS (
            SELECT *, min(value) OVER same AS low, (max(value) OVER same - min(value) OVER same) / {bins} AS width
            FROM {source} WHERE value IS NOT NULL WINDOW same AS (PARTITION BY {keys})
        ), placed AS (
            SELECT *, if(width = 0, 0, least(floor((value - low) / width + 1e-9), {bins - 1})) AS bin FROM ranged
        ), grid AS (
            SELECT {series_keys}, low, width, count(*) AS size, unnest(range(if(width = 0, 1, {bins}))) AS bin
            FROM ranged GROUP BY {series_keys}, low, width
        )
        SELECT {series_keys}, bin::INT AS bin, low + bin * width AS lower_edge, low + (bin + 1) * width AS upper_edge,
            coalesce(hits, 0) AS n, coalesce(hits, 0) / nullif(size * width, 0) AS density
        FROM grid LEFT JOIN (SELECT {series_keys}, bin, count(*) AS hits FROM placed GROUP BY ALL) USING ({series_keys}, bin)
    )"""


def box_stats(source: str, keys: str) -> str:
    """Build a subquery for the box plot statistics of ``value``, grouped by ``keys``."""
    return f"""(
        WITH boxes AS (
            SELECT {keys}, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
                quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
                quantile_cont(value, 0.75) AS q3, max(value) AS max_value
            FROM {source} WHERE value IS NOT NULL GROUP BY ALL
        ), judged AS (
            SELECT *, value < q1 - 1.5 * (q3 - q1) - 1e-9 OR value > q3 + 1.5 * (q3 - q1) + 1e-9 AS outlier
            FROM {source} JOIN boxes USING ({keys})
        )
        SELECT {keys}, n, mean, std, min_value, q1, median, q3, max_value,
            min(value) FILTER (NOT outlier) AS lower_whisker, max(value) FILTER (NOT outlier) AS upper_whisker,
            count(*) FILTER (outlier) AS n_outliers
        FROM judged GROUP BY ALL
    )"""


def scaled_features(fit_source: str, source: str, key: str, *columns: str) -> str:
    """Median-impute and standardize the ``columns`` of ``source`` using statistics from ``fit_source``.

    The subquery returns ``key``, ``feature`` and ``value`` in long format.
    """
    return f"""(
        WITH filled AS (
            SELECT column_name, median(value) OVER (PARTITION BY column_name) AS fill, coalesce(value, fill) AS x
            FROM {cells(fit_source, *columns)}
        ), fitted AS (
            SELECT column_name, fill, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
            FROM filled GROUP BY ALL
        )
        SELECT {key}, column_name AS feature, (coalesce(value, fill) - mean) / deviation AS value
        FROM {cells(source, *columns, keep=key)} LEFT JOIN fitted USING (column_name)
    )"""


def indicator_features(
    fit_source: str, source: str, key: str, *columns: str, skip: int = 0
) -> str:
    """One-hot encode ``source`` using the categories in ``fit_source``, dropping the first ``skip`` per column."""
    return f"""(
        WITH categories AS (
            SELECT column_name, value AS category FROM {cells(fit_source, *columns, cast="VARCHAR")}
            WHERE value IS NOT NULL GROUP BY column_name, value
            QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY value) > {skip}
        )
        SELECT {key}, column_name || '_' || category AS feature,
            (value IS NOT DISTINCT FROM category)::DOUBLE AS value, column_name
        FROM {cells(source, *columns, keep=key, cast="VARCHAR")} JOIN categories USING (column_name)
    )"""
