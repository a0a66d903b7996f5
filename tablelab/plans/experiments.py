"""A/B test analysis and customer segment comparisons using Welch's t-test."""

from pyspark.sql import DataFrame, SparkSession

from tablelab.functions.dates import to_calendar_date
from tablelab.operators.distributions import box_stats, histogram
from tablelab.operators.experiments import ABTest, compare_segments
from tablelab.plans.settings import require_between
from tablelab.sources.outputs import OutputFolder
from tablelab.sources.tables import read_table

EXPERIMENTS = ABTest(keys=("experiment_id",), variant="variant", value="metric_value")
HISTOGRAM_BINS = 20


def _arm_statistics(observations: DataFrame) -> DataFrame:
    return box_stats(
        observations.filter("variant IS NOT NULL"),
        "metric_value",
        ["experiment_id", "variant"],
    )


def _arm_densities(observations: DataFrame) -> DataFrame:
    valid_observations = EXPERIMENTS.measured(observations)
    return histogram(
        valid_observations,
        "metric_value",
        HISTOGRAM_BINS,
        ["experiment_id"],
        overlay=["variant"],
    )


def ab_test_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    alpha: float = 0.05,
) -> DataFrame:
    """Run Welch's t-test on each experiment at significance level ``alpha`` and write per-arm statistics."""
    require_between("alpha", alpha, 0.01, 0.10)
    observations = read_table(spark, data_dir, "ab_observations")
    return OutputFolder(spark, output_dir).write_all(
        verdicts=lambda: EXPERIMENTS.verdicts(EXPERIMENTS.arms(observations), alpha),
        arm_statistics=lambda: _arm_statistics(EXPERIMENTS.measured(observations)),
        arm_densities=lambda: _arm_densities(observations),
    )["verdicts"]


def ab_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary and box plot statistics for each experiment and variant."""
    return _arm_statistics(read_table(spark, data_dir, "ab_observations"))


def ab_density_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return density histograms for both arms of each experiment, with shared bins so they can be overlaid."""
    return _arm_densities(read_table(spark, data_dir, "ab_observations"))


def ab_test_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative t-test results per experiment and day, without correcting for repeated testing."""
    valid_df = EXPERIMENTS.measured(read_table(spark, data_dir, "ab_observations"))
    arms = EXPERIMENTS.arms_to_date(
        valid_df.withColumn("as_of_date", to_calendar_date("observed_at")), "as_of_date"
    )
    return EXPERIMENTS.verdicts(arms).select(
        "experiment_id",
        "as_of_date",
        "control_n",
        "treatment_n",
        "t_statistic",
        "p_value",
    )


def segment_sales_ttests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pairwise t-tests on order value between customer segments within each product category."""
    orders = read_table(spark, data_dir, "shop_orders")
    return compare_segments(orders, ["product_category"], "customer_segment", "sales")
