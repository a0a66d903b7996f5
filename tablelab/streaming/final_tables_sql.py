"""DuckDB SQL for the expected output of each streaming job after all input has been processed."""

from tablelab.plans.common_sql import ORDERS
from tablelab.plans.experiments_sql import ARM_MOMENTS, VALID_OBSERVATIONS, welch_test
from tablelab.plans.movies_sql import CURRENT_RATINGS, REQUEST_RECOMMENDATIONS_CTE
from tablelab.plans.reviews_sql import SCORED_CTE
from tablelab.plans.sales_series_sql import LATEST_STORE_SALES, full_window_mean

MONTHLY_SALES = f"""
SELECT strftime(ordered_at, '%Y-%m') AS year_month, region, count(*) AS n_orders, coalesce(sum(sales), 0) AS total_sales
FROM {ORDERS} WHERE ordered_at IS NOT NULL AND region IS NOT NULL GROUP BY ALL"""

AB_TEST_RESULTS = f"""
WITH arms AS (SELECT experiment_id, {ARM_MOMENTS} FROM {VALID_OBSERVATIONS} GROUP BY experiment_id)
SELECT experiment_id, n_a AS control_n, n_b AS treatment_n, mean_a AS control_mean, mean_b AS treatment_mean,
    t AS t_statistic, p AS p_value, coalesce(p < 0.05, false) AS reject_null
FROM {welch_test("arms")}"""

REVIEW_LABELS = f"""{SCORED_CTE}
SELECT review_id, product_id, posted_at, compound, sentiment FROM scored WHERE review_text != ''"""

RATINGS = f"SELECT * FROM {CURRENT_RATINGS}"

RECOMMENDATIONS = f"{REQUEST_RECOMMENDATIONS_CTE} SELECT request AS request_id, rank, movie_id, score FROM answers"

DAILY_SERIES = f"""
SELECT store_id, sales_date, report_id, sales, {full_window_mean("store_id", 6)} AS moving_avg FROM {LATEST_STORE_SALES}"""
