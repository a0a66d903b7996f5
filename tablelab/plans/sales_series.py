"""Sales time series built from daily store reports and from orders aggregated by day and hour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.dates import to_calendar_date, epoch_hours, from_epoch_seconds
from tablelab.operators.relational import align_by_key, group_totals, latest_per_key
from tablelab.operators.timeseries import DailySeries, fill_series_gaps
from tablelab.plans.settings import require_between
from tablelab.sources.outputs import OutputFolder
from tablelab.sources.tables import read_table

STORE_DAY_KEY = ("store_id", "sales_date")
STORE_SALES = DailySeries(keys=("store_id",), date="sales_date", value="sales")
DAYS_PER_WEEK = 7


def _read_latest_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales from the latest report for each store and date."""
    reports = read_table(spark, data_dir, "daily_sales")
    return latest_per_key(reports, STORE_DAY_KEY, ["report_id"]).drop("report_id")


def _aggregate_daily_orders(
    spark: SparkSession, data_dir: str, keys: Sequence[str]
) -> DataFrame:
    orders = read_table(spark, data_dir, "shop_orders").withColumn(
        "sales_date", to_calendar_date("ordered_at")
    )
    return group_totals(orders, [*keys, "sales_date"], "sales")


def _build_daily_order_series(
    spark: SparkSession, data_dir: str, *keys: str
) -> tuple[DailySeries, DataFrame]:
    """Aggregate daily order sales by ``keys``, filling days without orders with 0."""
    series = DailySeries(keys, "sales_date", "sales")
    daily_sales = _aggregate_daily_orders(spark, data_dir, keys).selectExpr(
        *keys, "sales_date", "total AS sales"
    )
    return series, series.regularize(daily_sales).drop("observed").fillna(
        {"sales": 0.0}
    )


def _compute_weekday_profile(daily_sales: DataFrame) -> DataFrame:
    return STORE_SALES.weekday_profile(daily_sales).withColumnRenamed(
        "mean", "mean_sales"
    )


def daily_sales_analysis_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: int = DAYS_PER_WEEK,
    horizon: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Smooth and decompose every store's sales, and append a moving-average forecast."""
    require_between("window", window, 3, 30)
    require_between("horizon", horizon, 1, 30)
    daily_sales = _read_latest_store_sales(spark, data_dir)
    decomposed = STORE_SALES.decompose(
        daily_sales.withColumn("moving_avg", STORE_SALES.moving_average(window)),
        DAYS_PER_WEEK,
    )
    with_forecast = STORE_SALES.append_forecast(decomposed, "moving_avg", horizon)
    output = OutputFolder(spark, output_dir)
    result = output.write(
        "history_and_forecast",
        with_forecast.select(
            *STORE_DAY_KEY,
            "row_type",
            "sales",
            "moving_avg",
            "trend",
            "seasonal",
            "residual",
        ),
    )
    history = result.filter("row_type = 'Actual'")
    skip_reason = STORE_SALES.decomposition_obstacle(DAYS_PER_WEEK).alias("obstacle")
    output.write_all(
        weekday_profile=lambda: _compute_weekday_profile(history),
        undecomposed_stores=lambda: history.filter("seasonal IS NULL")
        .select("store_id", skip_reason)
        .distinct(),
    )
    return result


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing moving averages over each store's last 3, 7 and 30 reports."""
    avg_cols = {
        f"avg_{window}": STORE_SALES.moving_average(window) for window in (3, 7, 30)
    }
    return _read_latest_store_sales(spark, data_dir).withColumns(avg_cols)


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sales per store and day of the week."""
    return _compute_weekday_profile(_read_latest_store_sales(spark, data_dir))


def regularize_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill date gaps in each store's series; inserted days are flagged and have null sales."""
    regularized = STORE_SALES.regularize(_read_latest_store_sales(spark, data_dir))
    return regularized.selectExpr(*STORE_DAY_KEY, "observed AS reported", "sales")


def last_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's most recent date and the latest sales reported for it."""
    latest = STORE_SALES.last_observation(
        read_table(spark, data_dir, "daily_sales"), version=["report_id"]
    )
    return latest.toDF("store_id", "last_date", "last_sales")


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    window: int = DAYS_PER_WEEK,
    horizon: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Backtest the moving-average forecast and return its errors per store and number of days ahead."""
    return STORE_SALES.backtest(
        _read_latest_store_sales(spark, data_dir), window, horizon
    )


def align_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join reported sales with order totals on store and date."""
    daily_sales = _read_latest_store_sales(spark, data_dir)
    reported_sales = daily_sales.selectExpr(
        *STORE_DAY_KEY, "true AS has_report", "sales AS reported_sales"
    )
    order_totals = _aggregate_daily_orders(spark, data_dir, ["store_id"]).toDF(
        *STORE_DAY_KEY, "n_orders", "order_sales"
    )
    return align_by_key(reported_sales, order_totals, STORE_DAY_KEY).fillna(
        {"has_report": False}
    )


def hourly_sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order counts and sales by region and hour, filling gaps with 0."""
    orders = read_table(spark, data_dir, "shop_orders").withColumn(
        "hour", epoch_hours("ordered_at")
    )
    return fill_series_gaps(
        group_totals(orders, ["region", "hour"], "sales"), ["region"], "hour"
    ).select(
        "region",
        from_epoch_seconds(F.col("hour") * 3600).alias("hour_start"),
        F.zeroifnull("n").alias("n_orders"),
        F.zeroifnull("total").alias("total_sales"),
    )


def order_sales_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose daily order sales per region and category into trend, weekly seasonality and residual."""
    series, daily_sales = _build_daily_order_series(
        spark, data_dir, "region", "product_category"
    )
    return series.decompose(daily_sales, DAYS_PER_WEEK)


def category_sales_forecast(
    spark: SparkSession, data_dir: str, window: int = 30, horizon: int = 30
) -> DataFrame:
    """Forecast daily sales per product category as the mean of its last ``window`` days."""
    series, daily_sales = _build_daily_order_series(spark, data_dir, "product_category")
    forecast = series.forecast(daily_sales, window, horizon)
    return forecast.toDF(
        "product_category", "days_ahead", "forecast_date", "forecast_sales"
    )
