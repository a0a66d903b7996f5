"""Test the batch jobs' secondary outputs, parameters and command-line interface."""

import csv
from pathlib import Path

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tablelab import cli
from tablelab.operators import profile
from tablelab.plans import (
    experiments_sql,
    movies_sql,
    purchases,
    purchases_sql,
    reviews_sql,
    sales_overview_sql,
    sales_series_sql,
)
from tablelab.plans.experiments import ab_test_job
from tablelab.plans.movies import movie_recommendation_job
from tablelab.plans.purchases import purchase_cleaning_job
from tablelab.plans.reviews import review_sentiment_job
from tablelab.plans.sales_overview import sales_exploration_job
from tablelab.plans.sales_series import daily_sales_analysis_job
from tablelab.sources.outputs import OutputFolder
from tablelab.sources.tables import read_table
from tests.support import assert_matches_sql, assert_same_rows, collect_rows

EXPECTED_JOB_OUTPUTS = {
    purchase_cleaning_job: {
        "audit": purchases_sql.CLEANING_AUDIT,
        "invalid_emails": purchases_sql.INVALID_EMAILS,
    },
    sales_exploration_job: {
        "totals": sales_overview_sql.SALES_TOTALS,
        "sales_histogram": sales_overview_sql.SALES_HISTOGRAM,
        "sales_box_stats": sales_overview_sql.SALES_BOX_STATS,
        "correlations": sales_overview_sql.ORDER_CORRELATIONS,
    },
    ab_test_job: {
        "verdicts": experiments_sql.AB_TEST_RESULTS,
        "arm_densities": experiments_sql.ARM_DENSITIES,
    },
    daily_sales_analysis_job: {
        "history_and_forecast": sales_series_sql.HISTORY_AND_FORECAST,
        "weekday_profile": sales_series_sql.WEEKDAY_PROFILE,
    },
    review_sentiment_job: {"sentiment_distribution": reviews_sql.SENTIMENT_SHARES},
    movie_recommendation_job: {
        "recommendations": movies_sql.RECOMMENDATIONS,
        "movie_similarities": movies_sql.MOVIE_SIMILARITIES,
        "sparsity": movies_sql.RATING_SPARSITY,
    },
}


@pytest.mark.parametrize("job", EXPECTED_JOB_OUTPUTS)
def test_rerun_overwrites_output_tables(spark, small_data, odd_data, tmp_path, job):
    for data_dir in (small_data, odd_data):
        job(spark, data_dir, str(tmp_path))
    for name, sql in EXPECTED_JOB_OUTPUTS[job].items():
        assert_matches_sql(OutputFolder(spark, str(tmp_path)).read(name), odd_data, sql)


def test_cleaning_job_writes_plain_csv_and_profiles(spark, odd_data, tmp_path):
    cleaned_df = purchase_cleaning_job(spark, odd_data, str(tmp_path))
    output = OutputFolder(spark, str(tmp_path))
    csv_rows = []
    for path in Path(output.path("cleaned_purchases")).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == cleaned_df.columns
        csv_rows += rows
    assert_same_rows(
        csv_rows,
        [
            ["" if cell is None else str(cell) for cell in row]
            for row in collect_rows(cleaned_df)
        ],
    )
    null_columns_df = (
        output.read("missing_values")
        .filter("table_name = 'cleaned'")
        .select("column_name")
    )
    assert_same_rows(
        null_columns_df,
        [("purchase_date",), ("purchase_month",), ("purchase_day_of_week",)],
    )
    for profile_name in ("column_types", "numeric_summary", "text_summary"):
        assert {row.table_name for row in output.read(profile_name).collect()} == {
            "raw",
            "cleaned",
        }


@pytest.mark.parametrize("tables", ["odd_data", "empty_data"])
def test_metrics_collected_during_write_match_separate_pass(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    output = OutputFolder(spark)
    dfs = {"cleaned": purchase_cleaning_job(spark, data_dir, output.location)}
    dfs["raw"] = read_table(spark, data_dir, "purchases")
    dfs_without_ids = {
        name: df.drop("transaction_id", "customer_id") for name, df in dfs.items()
    }
    assert_same_rows(output.read("column_types"), profile.table_info(dfs))
    assert_same_rows(
        output.read("missing_values"), profile.missing_report(profile.table_info(dfs))
    )
    assert_same_rows(
        output.read("numeric_summary"), profile.describe_numeric(dfs_without_ids)
    )
    assert_same_rows(output.read("text_summary"), profile.describe_categorical(dfs))
    assert_matches_sql(output.read("audit"), data_dir, purchases_sql.CLEANING_AUDIT)


def test_cleaning_job_scans_source_three_times(spark, small_data, monkeypatch):
    raw_df = read_table(spark, small_data, "purchases")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        purchases,
        "read_table",
        lambda *args: read_table(*args).mapInArrow(count_rows, raw_df.schema),
    )
    purchase_cleaning_job(spark, small_data)
    assert rows_read.value == 3 * raw_df.count()


def test_mllib_models_still_predict_after_cleaning_job(spark, odd_data):
    cleaned_df = purchase_cleaning_job(spark, odd_data)
    train_df = cleaned_df.select(
        array_to_vector(F.array("age")).alias("features"),
        F.col("purchase_amount").alias("label"),
    )
    assert (
        cleaned_df.sparkSession is spark
        and LinearRegression().fit(train_df).transform(train_df).first().prediction > 0
    )


def test_ab_test_respects_significance_level(spark, medium_data):
    results = (
        ab_test_job(spark, medium_data, alpha=0.10)
        .filter("p_value IS NOT NULL")
        .collect()
    )
    assert any(0.05 <= row.p_value < 0.10 for row in results)
    assert all(
        row.reject_null == (row.p_value < 0.10) == (row.winner is not None)
        for row in results
    )


@pytest.mark.parametrize(
    ("job", "name", "value"),
    [
        (ab_test_job, "alpha", 0.2),
        (daily_sales_analysis_job, "window", 2),
        (daily_sales_analysis_job, "horizon", 31),
    ],
)
def test_out_of_range_parameters_raise_before_reading_data(spark, job, name, value):
    with pytest.raises(ValueError, match=name):
        job(spark, "nowhere", **{name: value})


def test_cli_passes_parameters_to_job(spark, odd_data, tmp_path):
    path_args = ["--input", odd_data, "--output", str(tmp_path)]
    cli.main(
        ["daily_sales_analysis_job", *path_args, "--window", "3", "--horizon", "2"]
    )
    output = OutputFolder(spark, str(tmp_path))
    forecast_df = output.read("history_and_forecast").filter(
        "store_id = 4 AND row_type = 'Forecast'"
    )
    assert_same_rows(forecast_df.select("sales"), [(1.1,), (1.1,)])
    skip_reasons = [
        (2, "skipped days"),
        (3, "missing values"),
        (4, "too short"),
        (6, "too short"),
    ]
    assert_same_rows(output.read("undecomposed_stores"), skip_reasons)


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_has_a_cli_command(job):
    args = cli.build_parser().parse_args(
        [job.__name__, "--input", "in", "--output", "out"]
    )
    assert (args.job, args.data_dir, args.output_dir) == (job, "in", "out")
