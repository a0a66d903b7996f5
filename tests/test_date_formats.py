"""Test custom date formats against strptime. 02:30 on 10 March 2024 is in the session time zone's DST gap."""

import random
from datetime import date, datetime, timedelta

import pytest

from tablelab.functions.parsing import parse_date, parse_timestamp
from tablelab.operators.cleaning import parse_dates
from tablelab.plans.purchases import purchase_cleaning_job
from tests.support import add_file, assert_same_rows

# Maps each datetime pattern to its strftime equivalent.
FORMATS = {
    "dd.MM.yyyy": "%d.%m.%Y",
    "MM/dd/yyyy HH:mm": "%m/%d/%Y %H:%M",
    "yyyyMMdd": "%Y%m%d",
    "d MMM yy": "%d %b %y",
    "MMMM yyyy": "%B %Y",
    "yyyy-MM-dd'T'HH:mm:ss.SSSSSS": "%Y-%m-%dT%H:%M:%S.%f",
    "hh:mm a 'on' M/d/yyyy": "%I:%M %p on %m/%d/%Y",
    "yyyy年M月d日 (H$\\)": "%Y年%m月%d日 (%H$\\)",
}


def make_texts_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


@pytest.mark.parametrize("layout", FORMATS)
def test_parse_timestamp_matches_strptime(spark, layout):
    rng = random.Random(1)
    timestamps = [
        datetime(2000, 1, 1) + timedelta(days=rng.uniform(0, 15_000))
        for _ in range(300)
    ]
    formatted = [
        timestamp.strftime(FORMATS[layout])
        for timestamp in (*timestamps, datetime(2024, 3, 10, 2, 30))
    ]
    parsed_df = make_texts_df(spark, formatted).select(
        "text", parse_timestamp("text", [layout])
    )
    assert_same_rows(
        parsed_df,
        [(text, datetime.strptime(text, FORMATS[layout])) for text in formatted],
    )


def test_uses_first_format_that_yields_a_valid_date(spark):
    expected = [
        ("04/07/2024", 2, datetime(2024, 4, 7)),
        ("13/07/2024", 3, datetime(2024, 7, 13)),
        (" 29.02.2024\n", 1, datetime(2024, 2, 29)),
        ("04.07.2024 23:59", 4, datetime(2024, 7, 4, 23, 59)),
    ]
    invalid = [
        "29.02.2023",
        "13/13/2024",
        "4.7.2024",
        "04x07x2024",
        "04.07.2024 24:00",
        "٠٤.07.2024",
        "2024-07-04",
        "",
    ]
    formats = ["dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy", "dd.MM.yyyy HH:mm"]
    expected += [(text, None, None) for text in (*invalid, "01.01.0000", None)]
    assert_same_rows(
        parse_dates(
            make_texts_df(spark, [row[0] for row in expected]), "text", formats
        ),
        expected,
    )
    assert_same_rows(
        make_texts_df(spark, ["04/07/2024"]).select(parse_date("text", formats[::-1])),
        [(date(2024, 7, 4),)],
    )


def test_cleaning_job_uses_custom_date_formats(spark, tmp_path):
    rows = [
        {"transaction_id": 1, "customer_id": 1, "purchase_date": text}
        for text in ("04.07.2024", "2024-07-04")
    ]
    cleaned_df = purchase_cleaning_job(
        spark, add_file(tmp_path, "purchases", rows), date_formats=["dd.MM.yyyy"]
    )
    assert_same_rows(
        cleaned_df.select("purchase_date", "purchase_month"),
        [(date(2024, 7, 4), 7), (None, None)],
    )


@pytest.mark.parametrize(
    "formats",
    [[], "dd.MM.yyyy", ["dd.MM"], ["yyyy-QQ"], ["yyyy d dd"], ["yy hh"], ["yy H a"]],
)
def test_invalid_formats_raise_before_reading_data(spark, formats):
    with pytest.raises(ValueError, match="format"):
        parse_date("text", formats)
