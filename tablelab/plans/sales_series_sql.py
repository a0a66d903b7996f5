"""The time-series queries in DuckDB SQL."""

from tablelab.plans.common_sql import ORDERS, nan_to_null

LATEST_STORE_SALES = f"""(
    SELECT * FROM {nan_to_null("daily_sales", "sales")}
    QUALIFY row_number() OVER (PARTITION BY store_id, sales_date ORDER BY report_id DESC) = 1
)"""


def full_window_mean(keys: str, preceding: int, following: int = 0) -> str:
    """Build SQL for the rolling mean of ``sales``, which is null if the window is incomplete or contains a null."""
    window = f"(PARTITION BY {keys} ORDER BY sales_date ROWS BETWEEN {preceding} PRECEDING AND {following} FOLLOWING)"
    return f"if(count(sales) OVER {window} = {preceding + following + 1}, avg(sales) OVER {window}, NULL)"


def _decomposition_sql(source: str, keys: str) -> str:
    return f"""(
        WITH trended AS (
            SELECT *, if(
                count(sales) OVER series >= greatest(14, max(sales_date) OVER series - min(sales_date) OVER series + 1),
                {full_window_mean(keys, 3, 3)}, NULL
            ) AS trend, isodow(sales_date) AS weekday
            FROM {source} WINDOW series AS (PARTITION BY {keys})
        ), pattern AS (
            SELECT {keys}, weekday, avg(sales - trend) - avg(avg(sales - trend)) OVER (PARTITION BY {keys}) AS seasonal
            FROM trended GROUP BY {keys}, weekday
        )
        SELECT {keys}, sales_date, sales, trend, seasonal, sales - trend - seasonal AS residual
        FROM trended JOIN pattern USING ({keys}, weekday)
    )"""


def _date_spine_sql(source: str, keys: str) -> str:
    date_range = "generate_series(min(sales_date), max(sales_date), INTERVAL 1 DAY)"
    return f"(SELECT {keys}, unnest({date_range})::DATE AS sales_date FROM {source} GROUP BY {keys})"


def _daily_orders_sql(*keys: str) -> str:
    return f"""(
        SELECT {", ".join(keys)}, ordered_at::DATE AS sales_date, count(*) AS n, coalesce(sum(sales), 0) AS total
        FROM {ORDERS} WHERE {" AND ".join(f"{name} IS NOT NULL" for name in (*keys, "ordered_at"))} GROUP BY ALL
    )"""


def _daily_order_series_sql(*keys: str) -> str:
    key_list = ", ".join(keys)
    daily_orders = _daily_orders_sql(*keys)
    return f"""(
        SELECT {key_list}, sales_date, coalesce(total, 0) AS sales
        FROM {_date_spine_sql(daily_orders, key_list)} LEFT JOIN {daily_orders} USING ({key_list}, sales_date)
    )"""


HISTORY_AND_FORECAST = f"""
WITH history AS (
    SELECT store_id, sales_date, 'Actual' AS row_type, sales, {full_window_mean("store_id", 6)} AS moving_avg,
        trend, seasonal, residual
    FROM {_decomposition_sql(LATEST_STORE_SALES, "store_id")}
), final AS (
    SELECT * FROM history QUALIFY sales_date = max(sales_date) OVER (PARTITION BY store_id)
)
SELECT * FROM history
UNION ALL SELECT store_id, sales_date + unnest(range(1, 8))::INT, 'Forecast', moving_avg, NULL, NULL, NULL, NULL
FROM final"""

MOVING_AVERAGES = f"""
SELECT store_id, sales_date, sales, {full_window_mean("store_id", 2)} AS avg_3, {full_window_mean("store_id", 6)} AS avg_7,
    {full_window_mean("store_id", 29)} AS avg_30
FROM {LATEST_STORE_SALES}"""

WEEKDAY_PROFILE = f"""
WITH week AS (SELECT DISTINCT store_id, unnest(range(7))::INT AS weekday_no FROM daily_sales)
SELECT store_id, weekday_no, dayname(DATE '2024-01-01' + weekday_no) AS weekday_name, count(sales) AS n,
    avg(sales) AS mean_sales
FROM week LEFT JOIN (SELECT *, isodow(sales_date) - 1 AS weekday_no FROM {LATEST_STORE_SALES}) USING (store_id, weekday_no)
GROUP BY ALL"""

REGULARIZED_DAILY_SALES = f"""
SELECT store_id, sales_date, report_id IS NOT NULL AS reported, sales
FROM {_date_spine_sql("daily_sales", "store_id")} LEFT JOIN {LATEST_STORE_SALES} USING (store_id, sales_date)"""

LAST_DAY_SALES = f"""
SELECT store_id, sales_date AS last_date, sales AS last_sales FROM {LATEST_STORE_SALES}
QUALIFY sales_date = max(sales_date) OVER (PARTITION BY store_id)"""

FORECAST_ERRORS = f"""
WITH origins AS (
    SELECT store_id, sales_date AS origin, {full_window_mean("store_id", 6)} AS forecast,
        unnest(range(1, 8))::INT AS days_ahead
    FROM {LATEST_STORE_SALES}
)
SELECT store_id, days_ahead, count(forecast - sales) AS n, avg(forecast - sales) AS mean_error,
    avg(abs(forecast - sales)) AS mean_absolute_error
FROM (SELECT *, origin + days_ahead AS sales_date FROM origins) LEFT JOIN {LATEST_STORE_SALES} USING (store_id, sales_date)
GROUP BY ALL"""

ALIGNED_STORE_DAYS = f"""
SELECT store_id, sales_date, report_id IS NOT NULL AS has_report, sales AS reported_sales, n AS n_orders,
    total AS order_sales
FROM {LATEST_STORE_SALES} FULL JOIN {_daily_orders_sql("store_id")} USING (store_id, sales_date)"""

HOURLY_SALES = f"""
WITH timed AS (SELECT *, date_trunc('hour', ordered_at) AS hour_start FROM {ORDERS} WHERE region IS NOT NULL),
hours AS (
    SELECT region, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM timed GROUP BY region
)
SELECT region, hour_start, count(order_id) AS n_orders, coalesce(sum(sales), 0) AS total_sales
FROM hours LEFT JOIN timed USING (region, hour_start) GROUP BY ALL"""

ORDER_DECOMPOSITION = f"""
SELECT * FROM {_decomposition_sql(_daily_order_series_sql("region", "product_category"), "region, product_category")}"""

CATEGORY_FORECAST = f"""
WITH final AS (
    SELECT *, {full_window_mean("product_category", 29)} AS level FROM {_daily_order_series_sql("product_category")}
    QUALIFY sales_date = max(sales_date) OVER (PARTITION BY product_category)
)
SELECT product_category, days_ahead, sales_date + days_ahead AS forecast_date, level AS forecast_sales
FROM (SELECT *, unnest(range(1, 31))::INT AS days_ahead FROM final)"""
