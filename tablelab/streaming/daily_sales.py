"""Incrementally merge store sales reports and their corrections into a daily time series.

The series is partitioned by month. A summary table holds one row per store, with its latest six days and
its row count per month. A new day needs only that summary. For a correction or late-arriving day, the counts
identify the months holding the six rows on either side, regardless of gaps, so all other months are pruned.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.operators.relational import latest_per_key
from tablelab.plans.sales_series import STORE_DAY_KEY, STORE_SALES, DAYS_PER_WEEK
from tablelab.sources.outputs import OutputFolder
from tablelab.sources.tables import stream_table
from tablelab.streaming.sinks import BatchedTable, KeyedTable
from tablelab.workspace import checkpoint, run_concurrently

LOOKBACK_ROWS = DAYS_PER_WEEK - 1

_DAY_SCHEMA = "sales_date date, report_id bigint, sales double, moving_avg double"
_SERIES_SCHEMA = f"store_id bigint, {_DAY_SCHEMA}, month int"
_STORE_SUMMARY_SCHEMA = (
    f"store_id bigint, recent array<struct<{_DAY_SCHEMA}>>, days_by_month map<int, int>"
)
_MONTH_EXPR = "100 * year(sales_date) + month(sales_date) AS month"


def get_series_table(output: OutputFolder) -> KeyedTable:
    """Return the table holding the latest report and moving average for each store and day."""
    return KeyedTable(
        BatchedTable(
            output,
            "daily_series",
            _SERIES_SCHEMA,
            bucket_by="store_id",
            split_by="month",
        ),
        STORE_DAY_KEY,
    )


def upsert_reports(series_table: KeyedTable, reports: DataFrame, batch_id: int) -> None:
    """Upsert one micro-batch, reading only the rows near its reports and writing only the changed days.

    A day changes when it gets a newer report, or when a correction or late-arriving day alters its moving average.
    """
    output = series_table.batches.output
    summary_table = KeyedTable(
        BatchedTable(
            output, "store_summaries", _STORE_SUMMARY_SCHEMA, bucket_by="store_id"
        ),
        ["store_id"],
    )
    new_reports = checkpoint(latest_per_key(reports, STORE_DAY_KEY, ["report_id"]))
    summaries = checkpoint(
        summary_table.read(
            before=batch_id, matching=new_reports.select("store_id").distinct()
        )
    )
    history = series_table.read(
        before=batch_id,
        matching=checkpoint(_find_months_near_late_reports(new_reports, summaries)),
    )
    stored_days = history.drop("month").unionByName(
        summaries.select("store_id", F.inline("recent"))
    )
    days = checkpoint(_recompute_series(stored_days, new_reports))
    run_concurrently(
        output.spark,
        lambda: series_table.upsert(
            days.filter("changed").selectExpr(*stored_days.columns, _MONTH_EXPR),
            batch_id,
        ),
        lambda: summary_table.upsert(
            _update_store_summaries(days, summaries), batch_id
        ),
    )


def _find_months_near_late_reports(
    new_reports: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Return each stored (``store_id``, ``month``) with fewer than six rows between it and a late report's month."""
    late_reports = new_reports.join(summaries, "store_id").filter(
        "sales_date <= recent[0].sales_date"
    )
    late_months = (
        late_reports.selectExpr("store_id", _MONTH_EXPR)
        .distinct()
        .withColumnRenamed("month", "touched")
    )
    months = late_months.join(summaries, "store_id").select(
        "*", F.explode("days_by_month").alias("month", "days")
    )
    offset = F.col("month") - F.col("touched")
    distance_window = Window.partitionBy(
        "store_id", "touched", F.signum(offset)
    ).orderBy(F.abs(offset))
    distances = months.select(
        "store_id",
        "month",
        (F.sum("days").over(distance_window) - F.col("days")).alias("between"),
    )
    return (
        distances.filter(F.col("between") < LOOKBACK_ROWS)
        .select("store_id", "month")
        .distinct()
    )


def _recompute_series(stored_days: DataFrame, new_reports: DataFrame) -> DataFrame:
    """Return one row per store and day, flagged as ``added``, ``changed`` and ``latest`` (the store's last six days).

    ``stored_days`` may omit rows, but none within six rows of a new report, and only those averages are recomputed.
    """
    combined = stored_days.withColumn("stored", F.lit(True)).unionByName(
        new_reports.withColumn("stored", F.lit(False)), allowMissingColumns=True
    )
    # Break ties in favour of the stored report, so that a redelivered duplicate is a no-op.
    day_window = Window.partitionBy(*STORE_DAY_KEY)
    rank_column = {
        "place": F.row_number().over(
            day_window.orderBy(F.desc("report_id"), F.desc("stored"))
        )
    }
    ranked = combined.repartition("store_id").withColumns(
        rank_column | {"added": ~F.max("stored").over(day_window)}
    )
    store_window = Window.partitionBy("store_id").orderBy("sales_date")
    week_window = store_window.rowsBetween(-LOOKBACK_ROWS, 0)
    is_latest = F.lead("stored", LOOKBACK_ROWS).over(store_window).isNull()
    moving_avg = F.when(
        F.min("stored").over(week_window), F.col("moving_avg")
    ).otherwise(STORE_SALES.moving_average(DAYS_PER_WEEK))
    changed_expr = "NOT (stored AND refreshed <=> moving_avg) AS changed"
    deduplicated = ranked.filter("place = 1").withColumns(
        {"refreshed": moving_avg, "latest": is_latest}
    )
    return deduplicated.selectExpr(
        *STORE_DAY_KEY,
        "report_id",
        "sales",
        changed_expr,
        "added",
        "latest",
        "refreshed AS moving_avg",
    )


def _update_store_summaries(days: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return the updated summary of each changed store, with its ``recent`` days sorted newest first."""
    recent_day = F.when(
        F.col("latest"), F.struct("sales_date", "report_id", "sales", "moving_avg")
    )
    by_month = days.groupBy("store_id", F.expr(_MONTH_EXPR)).agg(
        F.collect_list(recent_day).alias("recent"),
        F.expr("int(count_if(added)) AS added"),
        F.expr("max(changed) AS changed"),
    )
    by_store = by_month.groupBy("store_id").agg(
        F.expr("sort_array(flatten(collect_list(recent)), false) AS recent"),
        F.expr("map_from_entries(collect_list(struct(month, added))) AS added"),
        F.expr("max(changed) AS changed"),
    )
    merged_counts_expr = "map_zip_with(days_by_month, added, (month, old, new) -> nvl(old, 0) + nvl(new, 0))"
    changed_stores = by_store.filter("changed").join(
        summaries.drop("recent"), "store_id", "left"
    )
    return changed_stores.selectExpr(
        "store_id", "recent", f"coalesce({merged_counts_expr}, added) AS days_by_month"
    )


def daily_sales_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each store's daily sales and weekly moving average as reports arrive."""
    series_table = get_series_table(OutputFolder(spark, output_dir))
    reports = stream_table(
        spark, data_dir, "daily_sales", files_per_batch, series_table.batches.output
    )
    series_table.batches.feed(
        reports,
        lambda batch_df, batch_id: upsert_reports(series_table, batch_df, batch_id),
    )
    return series_table.read().drop("month")
