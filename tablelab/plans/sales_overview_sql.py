"""The dashboard queries in DuckDB SQL."""

from tablelab.plans.common_sql import ORDERS, box_stats, cells, correlations, histogram

MONTHLY_TOTALS = f"""
SELECT strftime(ordered_at, '%Y-%m') AS year_month, count(*) AS n_orders, coalesce(sum(sales), 0) AS total_sales
FROM {ORDERS} WHERE ordered_at IS NOT NULL GROUP BY ALL ORDER BY year_month"""

SALES_TOTALS = f"""
WITH dated AS (SELECT *, strftime(ordered_at, '%Y-%m') AS month FROM {ORDERS}),
totals AS (
    SELECT column_name AS dimension, value AS member, coalesce(sum(sales), 0) AS total_sales
    FROM {cells("dated", "month", "product_category", "region", keep="sales", cast="VARCHAR")}
    WHERE value IS NOT NULL GROUP BY ALL
)
SELECT *, total_sales / nullif(sum(total_sales) OVER (PARTITION BY dimension), 0) AS share FROM totals"""

SALES_HISTOGRAM = f"SELECT bin, lower_edge, upper_edge, n FROM {histogram(cells(ORDERS, 'sales'), 50, 'column_name')}"

SALES_BOX_STATS = f"""
WITH grouped AS (
    SELECT 'all' AS scope, 'all' AS group_name, sales AS value FROM {ORDERS}
    UNION ALL SELECT 'category', product_category, sales FROM {ORDERS} WHERE product_category IS NOT NULL
)
SELECT * EXCLUDE (mean, std, min_value, max_value) FROM {box_stats("grouped", "scope, group_name")}"""

ORDER_CORRELATIONS = correlations(
    ORDERS, "sales", "profit", "units_sold", "customer_age"
)
