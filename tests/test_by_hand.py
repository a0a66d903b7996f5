"""Test reports against hand-calculated results on small tables."""

import math
from datetime import date, datetime

import numpy as np
import pandas as pd

from tablelab.operators.distributions import correlation_matrix
from tablelab.plans import (
    experiments,
    fraud_rules,
    movies,
    profiling,
    purchase_stages,
    purchases,
    sales_series,
)
from tablelab.sources.outputs import OutputFolder
from tests.odd_tables import DST_GAP_TIME
from tests.support import add_file, assert_same_rows

# Samples (0, 2) and (4, 6) give t = -4 / sqrt(2) with 2 degrees of freedom, where p = 1 - |t| / sqrt(2 + t^2).
T_OF_PAIRS = -math.sqrt(8)
P_OF_PAIRS = 1 - math.sqrt(0.8)


def table(data_dir, name: str, columns: str, rows: list[tuple], **constants) -> str:
    return add_file(
        data_dir, name, [dict(zip(columns.split(), row)) | constants for row in rows]
    )


def january_datetime(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 1, day, hour)


def write_observations(data_dir, observations: list[tuple]) -> str:
    rows = [
        (i, variant, value, january_datetime(day))
        for i, (day, variant, value) in enumerate(observations)
    ]
    return table(
        data_dir,
        "ab_observations",
        "observation_id variant metric_value observed_at",
        rows,
        experiment_id=1,
    )


def ratings(data_dir, events: list[tuple]) -> str:
    table(data_dir, "movies", "movie_id", [(1,), (2,), (3,)], title="Film")
    rows = [(i, *event, january_datetime(i + 1)) for i, event in enumerate(events)]
    return table(
        data_dir, "movie_ratings", "rating_id user_id movie_id rating rated_at", rows
    )


def test_welch_with_unequal_sizes_and_variances(spark, tmp_path):
    # The means are 2 and 6, with squared standard errors of 1/3 and 4.
    observations = [(1, "Control", x) for x in (1.0, 2.0, 3.0)] + [
        (1, "Treatment", x) for x in (4.0, 8.0)
    ]
    result_df = experiments.ab_test_job(
        spark, write_observations(tmp_path, observations)
    )
    expected = (-4 / math.sqrt(13 / 3), (13 / 3) ** 2 / (1 / 18 + 16))
    assert_same_rows(result_df.select("t_statistic", "degrees_of_freedom"), [expected])


def test_daily_ab_test_is_cumulative(spark, tmp_path):
    observations = [(1, "Control", 0.0), (1, "Treatment", 4.0), (1, "Control", 2.0)]
    observations += [(3, "Treatment", 6.0), (4, "control", 9.0)]
    expected = [
        (1, date(2024, 1, 1), 2, 1, None, None),
        (1, date(2024, 1, 3), 2, 2, T_OF_PAIRS, P_OF_PAIRS),
    ]
    assert_same_rows(
        experiments.ab_test_by_day(spark, write_observations(tmp_path, observations)),
        expected,
    )


def test_segments_are_compared_pairwise(spark, tmp_path):
    sales = [
        ("A", 0.0),
        ("A", 2.0),
        ("B", 4.0),
        ("B", 6.0),
        ("C", 20.0),
        ("C", 22.0),
        ("C", None),
    ]
    rows = [(i, *order) for i, order in enumerate(sales)]
    constants = {"store_id": 1, "product_category": "Toys"}
    data_dir = table(
        tmp_path, "shop_orders", "order_id customer_segment sales", rows, **constants
    )
    expected = [
        ("Toys", "A", "B", 2, 2, T_OF_PAIRS, P_OF_PAIRS, None),
        ("Toys", "A", "C", 2, 2, -math.sqrt(200), 1 - math.sqrt(200 / 202), "C"),
        ("Toys", "B", "C", 2, 2, -math.sqrt(128), 1 - math.sqrt(128 / 130), "C"),
    ]
    assert_same_rows(experiments.segment_sales_ttests(spark, data_dir), expected)


def test_forecasts_lag_behind_rising_sales(spark, tmp_path):
    # Sales equal the day of the month. Days 7 and 8 forecast 4 and 5, day 9 is missing, and day 10 has no later actuals.
    rows = [(day, date(2024, 1, day), float(day)) for day in (*range(1, 9), 10)]
    data_dir = table(
        tmp_path, "daily_sales", "report_id sales_date sales", rows, store_id=1
    )
    expected = [(1, 1, 1, -4.0, 4.0), (1, 2, 1, -5.0, 5.0), (1, 3, 1, -6.0, 6.0)]
    expected += [(1, horizon, 0, None, None) for horizon in range(4, 8)]
    assert_same_rows(sales_series.forecast_backtest(spark, data_dir), expected)


def test_reports_and_orders_are_outer_joined_by_store_and_day(spark, tmp_path):
    jan_1, jan_2, jan_3 = (date(2024, 1, day) for day in (1, 2, 3))
    reports = [(1, jan_1, 5.0), (2, jan_1, 7.0), (3, jan_2, None)]
    table(tmp_path, "daily_sales", "report_id sales_date sales", reports, store_id=1)
    orders = [
        (1, january_datetime(1, 9), 2.0),
        (2, january_datetime(1, 23), 3.0),
        (3, january_datetime(3), None),
        (4, None, 99.0),
    ]
    data_dir = table(
        tmp_path, "shop_orders", "order_id ordered_at sales", orders, store_id=1
    )
    expected = [
        (1, jan_1, True, 7.0, 2, 5.0),
        (1, jan_2, True, None, None, None),
        (1, jan_3, False, None, 1, 0.0),
    ]
    assert_same_rows(sales_series.align_store_days(spark, data_dir), expected)


def test_classification_report_with_false_positives_and_a_false_negative(
    spark, tmp_path
):
    payments = [
        (200.0, 1),
        (150.0, 1),
        (151.0, 0),
        (151.0, 0),
        *[(1.0, 0)] * 4,
        (999.0, None),
    ]
    rows = [(i, *payment) for i, payment in enumerate(payments)]
    data_dir = table(
        tmp_path,
        "card_payments",
        "payment_id amount is_fraud",
        rows + rows[:1],
        merchant_id=1,
        time_s=0,
    )
    expected = [
        ("Legitimate (0)", 4 / 5, 4 / 6, 8 / 11, 6),
        ("Fraud (1)", 1 / 3, 1 / 2, 2 / 5, 2),
        ("accuracy", None, None, 5 / 8, 8),
        ("macro avg", 17 / 30, 7 / 12, 31 / 55, 8),
        ("weighted avg", 41 / 60, 5 / 8, 71 / 110, 8),
    ]
    assert_same_rows(fraud_rules.classification_report(spark, data_dir), expected)


def test_timestamp_stats_are_interpolated_and_rounded_down(spark, tmp_path):
    for name in profiling.TIMESTAMP_TABLES:
        add_file(tmp_path, name, [])
    rows = [
        (second, DST_GAP_TIME.replace(second=second)) for second in (0, 1, 2, 11)
    ] + [(99, None)]
    data_dir = table(tmp_path, "shop_orders", "order_id ordered_at", rows, store_id=1)
    result_df = profiling.describe_timestamps(spark, data_dir)
    # The mean is 3.5 seconds past the minute, and the quartiles are 0.75, 1.5 and 4.25.
    expected_stats = (
        DST_GAP_TIME.replace(second=second) for second in (3, 0, 0, 1, 4, 11)
    )
    assert_same_rows(
        result_df.where("n > 0"), [("shop_orders", "ordered_at", 4, *expected_stats)]
    )


def test_ratings_matrix_columns_are_ordered_by_popularity(spark, tmp_path):
    events = [
        (1, 2, 3.0),
        (1, 2, 5.0),
        (2, 2, 1.0),
        (2, 3, 4.0),
        (1, 1, 2.0),
        (3, 1, 2.0),
        (3, 1, None),
        (2, 9, 5.0),
    ]
    expected = [(1, 2, 5.0, 2.0, None, None, None), (2, 2, 1.0, None, 4.0, None, None)]
    assert_same_rows(movies.ratings_matrix(spark, ratings(tmp_path, events)), expected)


def test_held_out_rating_does_not_leak_into_similarities(spark, tmp_path):
    # With user 1's rating of movie 2 held out, the vectors of movies 1 and 2 are (4, 3) and (0, 5).
    data_dir = ratings(
        tmp_path, [(1, 1, 4.0), (1, 2, 5.0), (2, 1, 3.0), (2, 2, 5.0), (1, 9, 5.0)]
    )
    output = OutputFolder(spark)
    assert_same_rows(
        movies.recommendation_backtest_job(spark, data_dir, output.location),
        [(1, 2, 0.6, 1)],
    )
    assert_same_rows(output.read("hit_rate"), [(1, 1, 1.0)])


def test_parses_timestamps_and_month_keys(spark, tmp_path):
    cases = {
        " 2024-3-10 02:30:00\t": DST_GAP_TIME,
        "2024-01": january_datetime(1),
        "JANUARY 5, 2024": january_datetime(5),
        "2024/1/5": january_datetime(5),
        **dict.fromkeys(["2024-1", "2024-13", "2023-02-29", "10:00:00", ""]),
        **dict.fromkeys(["2024-01-05 24:00:00", "2024-01-05 10:00:60"]),
    }
    table(
        tmp_path,
        "purchases",
        "purchase_date",
        [(text,) for text in cases],
        transaction_id=1,
        customer_id=1,
    )
    data_dir = table(
        tmp_path,
        "shop_orders",
        "order_id ordered_at",
        [(1, january_datetime(9)), (2, january_datetime(31))],
        store_id=1,
    )
    expected = [
        ("purchase_date", text, 1, timestamp) for text, timestamp in cases.items()
    ]
    expected += [("order_month", "2024-01", 2, january_datetime(1))]
    assert_same_rows(purchases.timestamp_text_parsing(spark, data_dir), expected)


def test_item_counts_are_profiled_at_each_cleaning_stage(spark, tmp_path):
    rows = [(1, "-1"), (2, "3"), (3, "3"), (3, "3"), (4, "many"), (5, None)]
    data_dir = table(
        tmp_path,
        "purchases",
        "transaction_id items_purchased",
        rows,
        customer_id=1,
        age="30",
        rating=4.0,
    )
    output = OutputFolder(spark)
    result_df = purchase_stages.purchase_cleaning_stages_job(
        spark, data_dir, output.location
    )
    bin_counts = [1, *[0] * 18, 4]
    no_histogram = [None] * 3
    expected = [
        ("raw", "string", 6, 1, *no_histogram),
        ("parsed", "double", 5, 2, *no_histogram),
        ("standardized", "double", 5, 2, *no_histogram),
        ("filled", "double", 5, 0, -1.0, 3.0, bin_counts),
        ("corrected", "double", 5, 0, 1.0, 3.0, bin_counts),
        ("cleaned", "double", 5, 0, *no_histogram),
    ]
    assert_same_rows(
        result_df.where("column_name = 'items_purchased'").drop("column_name"), expected
    )
    assert_same_rows(
        output.read("missing_after_filling"),
        [("purchase_amount", 5), ("purchase_date", 5)],
    )


def test_weekday_profile_and_daily_calendar_use_latest_reports(spark, tmp_path):
    # 1 January 2024 is a Monday, and its first report is superseded by a correction.
    reports = [(1, 1, 99.0), (5, 1, 2.0), (2, 3, math.nan), (3, 7, 6.0), (4, 8, 5.0)]
    rows = [
        (report_id, january_datetime(day).date(), sales)
        for report_id, day, sales in reports
    ]
    data_dir = table(
        tmp_path, "daily_sales", "report_id sales_date sales", rows, store_id=1
    )
    profile_df = sales_series.weekday_profile(spark, data_dir)
    assert_same_rows(
        profile_df.where("n > 0"), [(1, 0, "Monday", 2, 3.5), (1, 6, "Sunday", 1, 6.0)]
    )
    assert profile_df.where("n = 0 AND mean_sales IS NULL").count() == 5
    sales_by_day = {1: 2.0, 3: None, 7: 6.0, 8: 5.0}
    expected = [
        (1, january_datetime(day).date(), day in sales_by_day, sales_by_day.get(day))
        for day in range(1, 9)
    ]
    assert_same_rows(sales_series.regularize_daily(spark, data_dir), expected)


def test_hourly_calendar_includes_dst_gap_hour(spark, tmp_path):
    orders = [
        (1, 59, "North", 2.0),
        (1, 0, "North", 3.0),
        (4, 0, "North", math.nan),
        (9, 0, None, 1.0),
    ]
    rows = [
        (i, datetime(2024, 3, 10, hour, minute), *rest)
        for i, (hour, minute, *rest) in enumerate(orders)
    ]
    data_dir = table(
        tmp_path, "shop_orders", "order_id ordered_at region sales", rows, store_id=1
    )
    hourly_totals = [(1, 2, 5.0), (2, 0, 0.0), (3, 0, 0.0), (4, 1, 0.0)]
    expected = [
        ("North", datetime(2024, 3, 10, hour), *totals)
        for hour, *totals in hourly_totals
    ]
    assert_same_rows(sales_series.hourly_sales_calendar(spark, data_dir), expected)


def test_sparsity_counts_all_users_but_only_latest_ratings_of_known_movies(
    spark, tmp_path
):
    events = [
        (1, 1, 5.0),
        (1, 1, 3.0),
        (1, 2, 4.0),
        (2, 1, 2.0),
        (2, 1, None),
        (3, 99, 1.0),
        (4, 3, 1.0),
    ]
    assert_same_rows(
        movies.rating_sparsity(spark, ratings(tmp_path, events)), [(4, 3, 3, 12, 75.0)]
    )


def test_nan_counts_as_missing_but_null_like_strings_do_not(spark, tmp_path):
    for name in ("purchases", "subscribers", "employees", "shop_orders"):
        add_file(tmp_path, name, [])
    rows = [(1, math.nan, 0.0, 0.0, "")] * 2 + [
        (2, None, 0.0, None, "nan"),
        (3, 0.0, 0.0, 0.0, None),
    ]
    constants = {"merchant_id": 1, "time_s": 0, "amount": 1.0, "is_fraud": 0}
    data_dir = table(
        tmp_path,
        "card_payments",
        "payment_id v1 v2 v3 location_type",
        rows,
        **constants,
    )
    expected = [
        ("v1", 3, 75.0, 5, 1),
        ("location_type", 1, 25.0, 5, 2),
        ("v3", 1, 25.0, 5, 3),
    ]
    assert_same_rows(
        profiling.missing_report(spark, data_dir),
        [("card_payments", *row) for row in expected],
    )


def test_variant_densities_share_bins_and_integrate_to_one(spark, tmp_path):
    # The values span 0 to 10, so each of the 20 bins is 0.5 wide.
    observations = [(1, "Control", x) for x in (0.0, 0.4, 0.5, 3.0)] + [
        (1, "Treatment", 10.0),
        (1, "Holdout", 99.0),
    ]
    bins_df = experiments.ab_density_histogram(
        spark, write_observations(tmp_path, observations)
    ).drop("experiment_id")
    control_bins = [(0, 0.0, 0.5, 2, 1.0), (1, 0.5, 1.0, 1, 0.5), (6, 3.0, 3.5, 1, 0.5)]
    expected = [
        *(("Control", *row) for row in control_bins),
        ("Treatment", 19, 9.5, 10.0, 1, 2.0),
    ]
    assert_same_rows(bins_df.where("n > 0"), expected)
    assert bins_df.where("density = 0").count() == 36


def test_correlations_match_pandas_on_pairwise_complete_rows(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        rng.normal(size=(200, 3)) @ rng.normal(size=(3, 3)) + 1e4, columns=list("abc")
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    df = spark.createDataFrame(pdf).selectExpr(
        *(f"nanvl({name}, NULL) AS {name}" for name in pdf)
    )
    expected = [
        (a, b, len(pdf[[a, b]].dropna()), pdf[a].corr(pdf[b])) for a in pdf for b in pdf
    ]
    assert_same_rows(correlation_matrix(df, list(pdf)), expected)
