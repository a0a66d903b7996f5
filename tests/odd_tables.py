"""Small tables of edge-case rows. All names, addresses and malformed strings are synthetic test data."""

import random
from datetime import date, datetime, timedelta
from itertools import cycle, islice
from math import nan

# DST transitions in New York: 02:30 does not exist on the first date, and 01:30 occurs twice on the second.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)
DST_OVERLAP_TIME = datetime(2023, 11, 5, 1, 30)


def _generate_rows(count: int, **columns) -> list[dict]:
    """Generate rows by cycling through each column's values; lists of different lengths yield many combinations."""
    return [
        dict(zip(columns, values))
        for values in islice(zip(*map(cycle, columns.values())), count)
    ]


def _add_duplicates(rows: list[dict]) -> list[dict]:
    """Duplicate every seventh row and add skew by repeating the first row to fill about a third of the table."""
    return rows + rows[::7] + rows[:1] * (len(rows) // 2)


def purchases() -> list[dict]:
    rows = _generate_rows(
        90,
        transaction_id=range(80),
        customer_id=[1, 1, 2, 3],
        age=[
            "42",
            " 7 ",
            "forty",
            "1d",
            "nan",
            "+44",
            "3e1",
            "120",
            "\u00a018\t",
            "100",
            "-5",
            "",
            None,
        ],
        gender=["male", " FEMALE\t", "other ", "UNKNOWN", "", None, "non-BINARY"],
        product_category=[
            "N/A",
            " n/a",
            "GARDEN TOOLS\u00a0",
            "décor",
            "ÉCO  bags",
            "",
            None,
            "e-readers",
        ],
        purchase_amount=[
            "$1,250.75",
            "-40",
            "1.2.3",
            "2e2",
            ".99",
            "75.",
            ".",
            "free",
            None,
            "80",
            "9000000",
        ],
        purchase_date=[
            *(
                "2024-07-04",
                "2024-3-10 02:30:00",
                "2024/7/4",
                "July 4, 2024",
                " mAY 09, 2023\n",
                "2023-02-30",
            ),
            *(
                "2024-07-04 25:00:00",
                "Smarch 1, 2024",
                "2024-07",
                "24-07-04",
                "0000-01-01",
                "",
                None,
                "2024-2-29",
            ),
        ],
        rating=[1.0, 5.0, nan, None, 5.0, 1.0],
        email=[
            "a@b.co",
            "a@bco",
            "a@b.c",
            None,
            "a@b.co\n",
            " a@b.co",
            "é@b.co",
            "x.y+z@shop.example",
            "No Email",
        ],
        city=[
            "winston-SALEM",
            " ",
            None,
            "3rd  ward",
            "l'île",
            'a,"b"\\\nc',
            "x" * 1500,
            "",
            "st. - ouen",
        ],
        items_purchased=[
            "1",
            "2",
            "-3",
            "0",
            "two",
            "1_000",
            None,
            "500",
            "2.0",
            "0.5",
        ],
    )
    return _add_duplicates(rows) + [{**rows[2], "rating": None}]


def subscribers() -> list[dict]:
    rows = _generate_rows(
        70,
        subscriber_id=range(70),
        monthly_charges=[20.0, 80.0, 80.5, 99.0, 55.5, 101.25, 90.0],
        total_charges=[100.0, nan, 2500.0, None, 730.5, 64.0],
        tenure=[1.0, 24.0, nan, 23.0, None, 60.0, 5.0, 12.0],
        contract=[
            "Month-to-month",
            "One year",
            "Month-to-month",
            "month-to-month",
            "Two.year`s",
        ],
        online_security=["No", "Yes", None],
        tech_support=["Yes", None, "No", "No internet service"],
        gender=["Male", "Female", None, "male", "Male"],
        senior_citizen=[0, 0, 1],
        churn=[0, 1, 0, 0, None, 1, 0, 0, 1, 0, None],
    )
    return [
        *rows,
        {**rows[0], "subscriber_id": -1, "contract": "Unseen", "churn": None},
    ]


def employees() -> list[dict]:
    rows = _generate_rows(
        70,
        employee_id=range(70),
        age=[30],
        years_at_company=[0, 5, 6, 20],
        monthly_hours=[181.0, 180.0, nan, 200.0, None, 150.5, 190.0],
        salary=[3499.0, 3500.0, None, 1e9, nan, 2000.0],
        last_promotion=[4, 3, 9],
        satisfaction_score=[1.0, 2.0, 1.0, nan, 5.0],
        department=["R&D", "r&d", "Sales.EU", "Öffice", ""],
        job_role=["Clerk", "Lead"],
        education=[None, "First Degree", "Trade"],
        business_travel=["Never"],
        gender=["Female", None, "Male", "Male"],
        marital_status=[None],
        churn=[0, 1, 0, 0, None, 1, 0, 0, 1, 0, None],
    )
    return [
        *rows,
        {**rows[0], "employee_id": 2**62, "department": "Unseen", "churn": None},
    ]


def reviews() -> list[dict]:
    texts = [
        *(
            "good",
            "not good",
            "very good",
            "good but bad",
            "but",
            "bad but good but bad",
            "",
            None,
            " \t",
            "?!",
        ),
        *(
            "Well-made CAFÉ set!! @shop #deal www.x.example isn't_bad",
            "It isn’t very very GOOD",
            "not a good",
        ),
        *("seehttp://x.example/good bad http www", "cafe\u0301 \u2764\ufe0f x² ケルン"),
        *("good\u00a0\u2003bad\ngood", "ΚΑΛΌ good"),
        *(
            "slightly barely meh",
            "never not bad",
            "@ # @@good #_ good",
            "very unrated good",
            "good bad " * 2000,
        ),
    ]
    timestamps = [
        DST_GAP_TIME,
        DST_OVERLAP_TIME,
        datetime(2023, 12, 31, 23, 59, 59, 999_999),
    ]
    return _add_duplicates(
        _generate_rows(
            44,
            review_id=range(44),
            product_id=[1, 1, 2, 3],
            posted_at=timestamps,
            review_text=texts,
        )
    )


def sentiment_lexicon() -> list[dict]:
    valences = {
        "good": 2.0,
        "bad": -2.0,
        "wellmade": 1.9,
        "meh": -0.1,
        "café": 0.5,
        "unrated": None,
    }
    modifiers = {
        "very": "booster",
        "so": "booster",
        "slightly": "dampener",
        "barely": "dampener",
    }
    modifiers |= dict.fromkeys(("not", "isnt", "never"), "negator")
    word_rows = [
        {"token": token, "kind": "word", "valence": valence}
        for token, valence in valences.items()
    ]
    return word_rows + [
        {"token": token, "kind": kind} for token, kind in modifiers.items()
    ]


def forum_reviews() -> list[dict]:
    texts = [
        "not half bad",
        "half bad at all",
        "a Bit  of good",
        "bit of all right",
        "never so half-bad",
        None,
        "",
    ]
    return _add_duplicates(
        _generate_rows(
            14,
            review_id=range(14),
            product_id=[1],
            posted_at=[DST_GAP_TIME],
            review_text=texts,
        )
    )


def sentiment_phrases() -> list[dict]:
    idioms = {"not half bad": 1.5, "half bad": -1.0, "of all right": 2.5}
    idiom_rows = [
        {"phrase": phrase, "kind": "idiom", "valence": valence}
        for phrase, valence in idioms.items()
    ]
    return [*idiom_rows, {"phrase": "bit of", "kind": "dampener"}]


def card_payments() -> list[dict]:
    rows = _generate_rows(
        80,
        payment_id=range(80),
        merchant_id=[1, 1, 2, 1, 3, 4, 1],
        time_s=range(0, 8000, 100),
        amount=[
            10.0,
            150.0,
            150.01,
            10.0,
            900.0,
            900.0,
            0.0,
            42.5,
            43.5,
            44.5,
            45.5,
            20.0,
            1e6,
        ],
        v1=[0.0, -0.0, 1.5, -2.5, nan, 0.25, 0.5, 0.75, 3.0],
        v2=[1.0],
        v3=[0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, None, 0.9, 1.0],
        location_type=["Web", "web", None, "Shop"],
        is_fraud=[0, 0, 1, 0, 0, None, 0, 1, 0, 0, None],
    )
    return _add_duplicates(
        [
            *rows,
            {**rows[0], "payment_id": -1, "location_type": "Unseen", "is_fraud": None},
        ]
    )


def movies() -> list[dict]:
    return _generate_rows(
        9, movie_id=[-3, 1, 2, 3, 5, 8, 13, 21, 2**40], title=["Twin", "Twin", "Other"]
    )


def movie_ratings() -> list[dict]:
    rng = random.Random(7)
    rows = [
        {
            "rating_id": rating_id,
            "user_id": rng.choice([1, 1, 1, 1, *range(2, 12)]),
            "movie_id": rng.choice([1, 1, 2, 3, 5, 8, 2**40, 999]),
            "rating": rng.choice([1.0, 2.0, 3.0, 4.0, 5.0, 5.0, None, nan]),
            "rated_at": DST_GAP_TIME + timedelta(hours=rng.randrange(2)),
        }
        for rating_id in range(110)
    ]
    return _add_duplicates(
        [*rows, {**rows[0], "rating_id": 200, "user_id": 99, "rating": None}]
    )


def liked_movies() -> list[dict]:
    all_movie_ids = [row["movie_id"] for row in movies()]
    requests = {
        1: [1, 1, 2],
        2: [999],
        3: [13],
        4: all_movie_ids,
        5: all_movie_ids[:6],
        6: [5, 999],
    }
    return _add_duplicates(
        [
            {"request_id": r, "movie_id": movie_id}
            for r, liked_ids in requests.items()
            for movie_id in liked_ids
        ]
    )


def ab_observations() -> list[dict]:
    rng = random.Random(11)
    samples = {
        (1, "Control"): [round(rng.gauss(0.5, 0.05), 3) for _ in range(60)]
        + [nan, None, 0.999],
        (1, "Treatment"): [round(rng.gauss(0.6, 0.1), 3) for _ in range(40)],
        (1, "control"): [0.9],
        (1, None): [0.1, 0.2],
        (2, "Control"): [0.1] * 7,
        (2, "Treatment"): [0.7] * 5,
        (3, "Control"): [0.3] * 3,
        (3, "Treatment"): [0.1, 0.2],
        (4, "Control"): [0.4],
        (4, "Treatment"): [0.4, 0.4],
        (5, "Treatment"): [0.2, 0.3, 0.8],
        (6, "Holdout"): [0.5, 0.6],
        (7, "Control"): [nan, None],
    }
    rows = [
        {"experiment_id": experiment, "variant": variant, "metric_value": value}
        for (experiment, variant), values in samples.items()
        for value in values
    ]
    return [
        {
            **row,
            "observation_id": i,
            "observed_at": DST_GAP_TIME + timedelta(hours=11 * (i % 9)),
        }
        for i, row in enumerate(rows)
    ]


def shop_orders() -> list[dict]:
    timestamps = [DST_GAP_TIME + timedelta(hours=13 * step) for step in range(-30, 50)]
    rows = _generate_rows(
        170,
        order_id=range(170, 0, -1),
        store_id=[1, 1, 2, 3, 9],
        ordered_at=[
            *timestamps,
            None,
            datetime(2024, 2, 29, 23, 59, 59),
            datetime(2024, 3, 1),
        ],
        product_category=[
            "Gadgets",
            "Gadgets",
            "gadgets",
            "Gadgets ",
            None,
            "Décor",
            "Gadgets",
        ],
        region=["Coast", None, "Coast", "Lakes"],
        sales=[10.0, 10.0, -25.5, nan, None, 0.0, 99.99, 2500.0, 0.125, 10.0, 47.5],
        profit=[1.0, -0.001, None, 5.0, nan, 5.0, 0.125, 2.5],
        units_sold=[1, 0, None, 3, 2, 2, 1, 8, 4],
        customer_age=[30, 41, None, 18, 77, None],
        payment_method=["Card", "Cash", None],
        customer_segment=["New", "Loyal", None, "New", "Regular"],
    )
    single_order_store = {"store_id": 4, "ordered_at": DST_GAP_TIME, "region": "Hills"}
    return [
        *rows,
        {**single_order_store, "order_id": 171, "product_category": "Unsold"},
        {"order_id": 172, "store_id": 5},
    ]


def daily_sales() -> list[dict]:
    start_date = date(2024, 2, 20)
    weekly_seasonality = [3.0, -1.0, 0.0, 2.0, -4.0, 1.0, -1.0]
    series = {
        1: {day: 100 + 0.5 * day + weekly_seasonality[day % 7] for day in range(45)},
        2: {day: 50.0 + day % 5 for day in range(40) if day not in (10, 11, 30)},
        3: {day: nan if day == 8 else None if day == 19 else 7.0 for day in range(20)},
        4: {day: 0.1 * day for day in range(13)},
        5: {day: 9.0 for day in range(14)},
        6: {0: 1.0},
    }
    reports = [
        (store, day, sales)
        for store, sales_by_day in series.items()
        for day, sales in sales_by_day.items()
    ]
    reports = [(1, 3, 999.0), (3, 19, 5.0), (5, 2, None), *reports]
    return _add_duplicates(
        [
            {
                "report_id": report_id,
                "store_id": store,
                "sales_date": start_date + timedelta(days=day),
                "sales": sales,
            }
            for report_id, (store, day, sales) in enumerate(reports)
        ]
    )


TABLES = (
    purchases,
    subscribers,
    employees,
    reviews,
    sentiment_lexicon,
    forum_reviews,
    sentiment_phrases,
    card_payments,
    movies,
    movie_ratings,
    liked_movies,
    ab_observations,
    shop_orders,
    daily_sales,
)
