"""DuckDB SQL equivalents of the order-level queries."""

from tablelab.plans.common_sql import ORDERS, PURCHASES

FIRST_ORDERS = f"SELECT * FROM {ORDERS} ORDER BY order_id LIMIT 5"

MOST_PROFITABLE_ORDERS = f"""
SELECT row_number() OVER (ORDER BY profit DESC, order_id)::INT AS rank, order_id, product_category, profit
FROM {ORDERS} WHERE profit IS NOT NULL ORDER BY 1 LIMIT 10"""

SALES_RANKS = f"""
SELECT order_id, sales, row_number() OVER (ORDER BY sales NULLS LAST, order_id) AS place_ascending,
    row_number() OVER (ORDER BY sales DESC NULLS LAST, order_id) AS place_descending
FROM {ORDERS}"""

UNIT_ECONOMICS = f"""
SELECT order_id, round_even((sales - profit) * 100, 0) / 100 AS cost,
    round_even(profit / nullif(sales, 0) * 100 * 100, 0) / 100 AS margin_percent,
    round_even(sales / nullif(units_sold, 0) * 100, 0) / 100 AS unit_price,
    try_cast(trunc(sales) AS BIGINT) AS whole_sales
FROM {ORDERS} WHERE sales IS NOT NULL AND profit IS NOT NULL"""

CALENDAR_FIELDS = """
SELECT order_id, month(ordered_at)::INT AS month_no, (isodow(ordered_at) - 1)::INT AS weekday_no,
    dayname(ordered_at) AS weekday_name, strftime(ordered_at, '%Y-%m') AS year_month,
    strftime(ordered_at, '%Y-%m-%d %H:%M:%S') AS ordered_text, ordered_at::DATE + 1 AS next_day,
    ([0.9, 1.0, 1.1, 1.05, 1.15, 1.25, 0.85]::DOUBLE[])[isodow(ordered_at)] AS weekday_factor
FROM shop_orders"""


def _mode(column: str) -> str:
    return f"(SELECT {column} FROM shop_orders GROUP BY 1 ORDER BY count({column}) DESC, 1 LIMIT 1)"


FILLED_ORDERS = f"""
SELECT order_id, coalesce(o.customer_age, median(o.customer_age) OVER ()) AS customer_age,
    coalesce(o.sales, avg(o.sales) OVER ()) AS sales, coalesce(o.profit, avg(o.profit) OVER ()) AS profit,
    coalesce(o.units_sold, {_mode("units_sold")}) AS units_sold,
    coalesce(o.payment_method, {_mode("payment_method")}) AS payment_method, coalesce(o.region, 'Unknown') AS region,
    (o.customer_age IS NULL)::INT + (o.sales IS NULL)::INT + (o.profit IS NULL)::INT + (o.units_sold IS NULL)::INT
        + (o.payment_method IS NULL)::INT + (o.region IS NULL)::INT AS n_missing
FROM {ORDERS} AS o"""

CAPPED_ORDERS = f"""
WITH fenced AS (
    SELECT *, quantile_cont(sales, 0.25) OVER category AS q1, quantile_cont(sales, 0.75) OVER category AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
    FROM {ORDERS} WINDOW category AS (PARTITION BY product_category)
)
SELECT order_id, product_category,
    if(sales IS NULL, NULL, least(greatest(sales, lower_bound), upper_bound)) AS capped_sales, lower_bound, upper_bound
FROM fenced"""

ORDERS_AND_PURCHASES = f"""
SELECT 'shop_orders' AS source, order_id AS record_id, product_category, store_id, sales FROM {ORDERS}
UNION ALL BY NAME
SELECT 'purchases' AS source, transaction_id AS record_id, product_category, customer_id, rating FROM {PURCHASES}"""
