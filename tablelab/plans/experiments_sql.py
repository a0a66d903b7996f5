"""DuckDB SQL equivalents of the experiment queries."""

from tablelab.plans.common_sql import OBSERVATIONS, ORDERS, box_stats, histogram

VALID_OBSERVATIONS = f"""(
    SELECT *, metric_value AS value FROM {OBSERVATIONS}
    WHERE variant IN ('Control', 'Treatment') AND metric_value IS NOT NULL
)"""


def _moments(expr: str, suffix: str) -> str:
    variance = f"if(count({expr}) > 1, if(min({expr}) = max({expr}), 0, var_samp({expr})), NULL)"
    return f"count({expr}) AS n_{suffix}, avg({expr}) AS mean_{suffix}, {variance} / count({expr}) AS u_{suffix}"


ARM_MOMENTS = ", ".join(
    _moments(f"if(variant = '{arm}', metric_value, NULL)", side)
    for arm, side in (("Control", "a"), ("Treatment", "b"))
)


def welch_test(moments_table: str) -> str:
    """Return a subquery that adds Welch's t-test columns ``t``, ``df`` and ``p`` to a table of sample moments.

    Substituting t = sqrt(df) * sinh(x) makes the t density proportional to cosh(x) ** -df, which is
    integrated with Simpson's rule in 2000 steps. The tail beyond x = 40 / sqrt(df) is negligible.
    """
    return f"""(
        SELECT *, (mean_a - mean_b) / nullif(sqrt(u_a + u_b), 0) AS t,
            pow(u_a + u_b, 2) / nullif(u_a * u_a / (n_a - 1) + u_b * u_b / (n_b - 1), 0) AS df,
            least(asinh(abs(t) / sqrt(df)), 40 / sqrt(df)) / 2000 AS step,
            1 - 2 * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(pi()) * step / 3 * list_sum(
                [if(i IN (0, 2000), 1, 2 + 2 * (i % 2)) * pow(cosh(i * step), -df) FOR i IN range(2001)]
            ) AS p
        FROM {moments_table}
    )"""


AB_TEST_RESULTS = f"""
WITH arms AS (SELECT experiment_id, {ARM_MOMENTS} FROM {OBSERVATIONS} GROUP BY experiment_id)
SELECT experiment_id, n_a AS control_n, n_b AS treatment_n, mean_a AS control_mean, mean_b AS treatment_mean,
    t AS t_statistic, df AS degrees_of_freedom, p AS p_value, coalesce(p < 0.05, false) AS reject_null,
    if(p < 0.05, if(t > 0, 'Control', 'Treatment'), NULL) AS winner
FROM {welch_test("arms")}"""

TESTS_BY_DAY = f"""
WITH days AS (SELECT DISTINCT experiment_id, observed_at::DATE AS as_of_date FROM {VALID_OBSERVATIONS}),
arms AS (
    SELECT experiment_id, as_of_date, {ARM_MOMENTS} FROM days JOIN {VALID_OBSERVATIONS} USING (experiment_id)
    WHERE observed_at::DATE <= as_of_date GROUP BY experiment_id, as_of_date
)
SELECT experiment_id, as_of_date, n_a AS control_n, n_b AS treatment_n, t AS t_statistic, p AS p_value
FROM {welch_test("arms")}"""

SEGMENT_TESTS = f"""
WITH segments AS (
    SELECT product_category, customer_segment, {_moments("sales", "a")}
    FROM {ORDERS} WHERE sales IS NOT NULL GROUP BY product_category, customer_segment
), pairs AS (
    SELECT * FROM segments AS one(product_category, segment_a)
    JOIN segments AS other(product_category, segment_b, n_b, mean_b, u_b) USING (product_category)
    WHERE segment_a < segment_b
)
SELECT product_category, segment_a, segment_b, n_a, n_b, t AS t_statistic, p AS p_value,
    if(p < 0.05, if(t > 0, segment_a, segment_b), NULL) AS higher_segment
FROM {welch_test("pairs")}"""

VARIANT_STATISTICS = f"""
WITH valued AS (SELECT experiment_id, variant, metric_value AS value FROM {OBSERVATIONS})
SELECT * FROM {box_stats("valued", "experiment_id, variant")}"""

ARM_DENSITIES = (
    f"SELECT * FROM {histogram(VALID_OBSERVATIONS, 20, 'experiment_id', 'variant')}"
)
