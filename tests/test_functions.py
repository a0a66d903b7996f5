"""Test column expressions against hand-calculated cases. Email addresses and malformed strings are synthetic."""

import math
import random
import re
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelab.functions import columns, dates, numbers, parsing, text
from tablelab.functions.probability import student_t_p_value
from tests.odd_tables import DST_OVERLAP_TIME, DST_GAP_TIME


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases: dict, data_type: str = "string") -> None:
        df = spark.createDataFrame([(value,) for value in cases], f"x {data_type}")
        assert (
            dict(zip(cases, (row[0] for row in df.select(expression("x")).collect())))
            == cases
        )

    return assert_cases


def make_random_texts(tokens: list[str], count: int = 1500) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(count)]


def test_coerce_numeric_accepts_only_decimal_notation(check):
    valid = {
        "42": 42.0,
        " 7\t": 7.0,
        "\u00a0+44\n": 44.0,
        "75.": 75.0,
        ".99": 0.99,
        "-3e1": -30.0,
    }
    invalid = [
        "forty",
        "1d",
        "40f",
        "nan",
        "Infinity",
        "1e999",
        "1_000",
        "0x10",
        "٤",
        "1 2",
        ".",
        "",
        None,
    ]
    check(parsing.coerce_numeric, valid | dict.fromkeys(invalid))


def test_parse_amount_keeps_only_digits_and_dots(check):
    check(
        parsing.parse_amount,
        {"$1,250.75": 1250.75, "-40": 40.0, "1e3": 13.0, "1.2.3": None, None: None},
    )
    check(
        lambda x: parsing.parse_amount(x, keep_sign=True), {"-$40": -40.0, "4-0": None}
    )


def test_parse_date_accepts_four_default_formats(check):
    valid = [
        "2021-07-04",
        "2021-7-4 23:59:59",
        "2021/7/4",
        "July 4, 2021",
        "\u00a0jULY 04, 2021 ",
    ]
    invalid = [
        "2021-02-30",
        "2021-07",
        "2021-07-04 24:00:00",
        "2021/7-4",
        "Jul 4, 2021",
        "2021-07-04T1",
        "",
        None,
    ]
    check(
        parsing.parse_date,
        dict.fromkeys(valid, date(2021, 7, 4)) | dict.fromkeys(invalid),
    )


def test_casing_and_stripping_match_python(check):
    texts = make_random_texts(
        [*"aBéÖж-'3. \t\n", "\u00a0", "\u3000", "\U00010428", "\U0001f642"]
    )
    check(text.strip, {value: value.strip() for value in texts})
    check(text.capitalize, {value: value.capitalize() for value in texts})
    check(text.title_case, {value: value.title() for value in texts})


def test_capitalize_normalizes_final_sigma(check):
    check(
        text.capitalize,
        {"ΑΣ": "Ας", "ας": "Ας", "ΣΑΣ ΣΑΣ": "Σας σας", "İZMIR": "İzmir"},
    )


def test_labels_are_standardized(check):
    categories = {
        " GARDEN TOOLS ": "Garden tools",
        "N/A": "Uncategorized",
        " ": "",
        None: None,
    }
    check(lambda x: text.standardize_category(x, {"N/a": "Uncategorized"}), categories)
    check(lambda x: text.standardize_category(x, {}), {"aB": "Ab"})
    check(
        lambda x: text.standardize_title(x, "Unknown"),
        {"winston-SALEM": "Winston-Salem", " ": "Unknown"},
    )


def test_email_validation_requires_full_match(check):
    invalid = [
        "a@bco",
        "a@b.c",
        "a@b.co\n",
        " a@b.co",
        "é@b.co",
        "a@" + "b." * 50_000,
        "",
        None,
    ]
    check(text.is_valid_email, {"a.b+c@d-e.f.co": True} | dict.fromkeys(invalid, False))


def test_clean_text_matches_stepwise_reference(check):
    def reference_clean_text(value: str) -> str:
        value = value.lower()
        for pattern in (r"(http|www)\S+", r"@\w+", r"#\w+", r"[^\w\s]"):
            value = re.sub(pattern, "", value)
        return " ".join(value.split())

    texts = make_random_texts(
        [*"aB_É²ケ@#.'- \t\n\u00a0\u0301\ufe0f\U0001f642\U00010400", "HTTP", "www"]
    )
    check(
        text.clean_text,
        {value: reference_clean_text(value) for value in texts} | {None: ""},
    )


def test_long_whitespace_runs_take_linear_time(check):
    spaces = " " * 500_000
    check(text.strip, {f"a{spaces}b{spaces}": f"a{spaces}b"})
    check(text.clean_text, {f"a{spaces}b{spaces}": "a b"})


def test_rounding_matches_numpy(check):
    values = [
        0.125,
        0.135,
        2.675,
        1.005,
        *np.random.default_rng(3).normal(0, 50, 500).round(3).tolist(),
    ]
    check(
        lambda x: numbers.round_half_even(x, 2),
        {value: np.round(value, 2) for value in values},
        "double",
    )
    check(
        lambda x: numbers.round_half_even(x, 2).cast("string"),
        {-0.001: "0.0"},
        "double",
    )


def test_numeric_functions_propagate_missing_values(check):
    check(numbers.nan_to_null, {math.nan: None, 1.0: 1.0}, "double")
    check(
        lambda x: numbers.clip(x, 1, 9),
        {-2.0: 1.0, 5.0: 5.0, 10.0: 9.0, None: None},
        "double",
    )
    check(
        lambda x: numbers.elementwise_max(x, F.lit(1)), {0: 1, 2: 2, None: None}, "int"
    )
    check(
        numbers.whole_number,
        {-1.9: -1, 1.9: 1, 2.0**63: None, -(2.0**63): -(2**63), -1e19: None},
        "double",
    )


def test_lookups(check):
    check(
        lambda x: columns.map_values(x, {0: "no", 1: "yes"}),
        {1: "yes", 2: None, None: None},
        "bigint",
    )
    check(
        lambda x: columns.replace_values(x, {"a": "b"}),
        {"a": "b", "aa": "aa", None: None},
    )
    check(
        lambda x: columns.array_lookup([0.5, 1.5], x),
        {1: 1.5, 2: None, None: None},
        "int",
    )


def test_conditional_update_uses_last_matching_rule(check):
    def apply_rules(x):
        return columns.conditional_update(
            F.lit("none"), (F.col(x) > 0, "some"), (F.col(x) > 5, "many")
        )

    check(apply_rules, {0: "none", 1: "some", 6: "many", None: "none"}, "int")


def test_timestamp_functions_ignore_dst(check):
    timestamps = [
        DST_GAP_TIME,
        DST_OVERLAP_TIME,
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    epoch_seconds = {
        ts: (ts - datetime(1970, 1, 1)).total_seconds() for ts in timestamps
    }
    check(
        dates.timestamp_text,
        {ts: f"{ts:%Y-%m-%d %H:%M:%S}" for ts in timestamps},
        "timestamp_ntz",
    )
    check(dates.weekday_name, {ts: f"{ts:%A}" for ts in timestamps}, "timestamp_ntz")
    check(
        dates.epoch_micros,
        {ts: value * 1e6 for ts, value in epoch_seconds.items()},
        "timestamp_ntz",
    )
    check(
        dates.epoch_hours,
        {ts: value // 3600 for ts, value in epoch_seconds.items()},
        "timestamp_ntz",
    )
    check(
        dates.from_epoch_seconds,
        {int(epoch_seconds[DST_GAP_TIME]): DST_GAP_TIME},
        "bigint",
    )


def test_p_values_match_closed_forms(spark):
    def even_dof_p_value(t: float, dof: int) -> float:
        indices = np.arange(1, dof // 2)
        terms = np.exp(np.cumsum(np.log1p(-0.5 / indices) - np.log1p(t * t / dof)))
        return 1 - abs(t) / math.sqrt(dof + t * t) * (1 + math.fsum(terms))

    t_values = [0.0, 1e-5, -0.3, 1.0, 2.0, -6.0]
    cases = [(t, 1.0, 1 - 2 * math.atan(abs(t)) / math.pi) for t in t_values]
    cases += [
        (t, float(dof), even_dof_p_value(t, dof))
        for t in t_values
        for dof in (2, 10, 10**6, 10**6 + 2)
    ]
    cases += [(t, 1e14, math.erfc(abs(t) / math.sqrt(2))) for t in t_values]
    cases += [(None, 3.0, None), (1.0, None, None), (1e9, 50.0, 0.0)]
    df = spark.createDataFrame(cases, "t double, degrees double, wanted double")
    for row in df.withColumn("p", student_t_p_value("t", "degrees")).collect():
        assert row.p == pytest.approx(row.wanted, abs=1e-10), row
