"""Test selection-based quantiles against NumPy, covering single rounds, multiple rounds and inaccurate sketches."""

import numpy as np
import pytest

from tablelab.operators import selection
from tablelab.operators.distributions import box_stats
from tablelab.operators.selection import MOMENTS, group_quantiles
from tablelab.session import MAX_ROWS_PER_TASK
from tests.support import LARGE_DATA_CONF, assert_same_rows, settings

QUANTILES = {"p0": 0, "p01": 0.01, "q1": 0.25, "median": 0.5, "p83": 0.83, "p100": 1}
DISTRIBUTIONS = {
    "distinct": "tan(id)",
    "sorted": "id",
    "tied": "if(id % 3 = 0, 0.5, id % 7)",
    "half tied": "if(id % 2 = 0, 0, exp(sin(id)))",
    "halves": "id % 2",
    "constant": "0.1",
    "gappy": "if(id % 1000 = 0, -id, NULL)",
    "blank": "NULL",
}


def make_distributions_df(spark, n_rows: int):
    stack_args = ", ".join(
        f"'{name}', double({sql})" for name, sql in DISTRIBUTIONS.items()
    )
    return spark.range(n_rows, numPartitions=5).selectExpr(
        f"stack({len(DISTRIBUTIONS)}, {stack_args}) AS (shape, x)"
    )


def numpy_quantiles(df) -> list[tuple]:
    groups = (
        (key, rows.x.dropna())
        for key, rows in df.toPandas().groupby("shape", dropna=False)
    )
    return [
        (
            key if key == key else None,
            len(x),
            *(np.quantile(x, list(QUANTILES.values())) if len(x) else [None] * 6),
        )
        for key, x in groups
    ]


@pytest.fixture
def ranked(monkeypatch) -> list[int]:
    """Record the number of rows ranked in each selection round."""
    row_counts = []
    original_count_cells = selection.count_cells

    def spy_count_cells(*args):
        row_counts.append((cells := original_count_cells(*args)).count())
        return cells

    monkeypatch.setattr(selection, "count_cells", spy_count_cells)
    return row_counts


def test_single_round_ranks_only_bracketed_values(spark, ranked):
    df = make_distributions_df(spark, 60_000)
    assert_same_rows(
        group_quantiles(df, "x", ["shape"], QUANTILES).table, numpy_quantiles(df), 1e-12
    )
    assert len(ranked) == 1 and ranked[0] < 0.02 * 150_000


@pytest.mark.parametrize(
    "limits", [{MAX_ROWS_PER_TASK: 1}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"]
)
def test_oversized_bracket_is_narrowed_over_multiple_rounds(spark, ranked, limits):
    df = make_distributions_df(spark, 60_001)
    with settings(spark, limits):
        assert_same_rows(
            group_quantiles(df, "x", ["shape"], QUANTILES).table,
            numpy_quantiles(df),
            1e-12,
        )
    assert 2 <= len(ranked) <= 3 and max(ranked) <= 5 * len(DISTRIBUTIONS) * len(
        QUANTILES
    )


def test_handles_small_groups_and_null_key(spark):
    df = spark.range(5000).selectExpr(
        "string(nullif(floor(sqrt(2 * id)), 7)) AS shape", "round(tan(id), 1) AS x"
    )
    assert_same_rows(
        group_quantiles(df, "x", ["shape"], QUANTILES).table, numpy_quantiles(df), 1e-12
    )


def test_quantiles_are_exact_when_bracket_excludes_target_rank(spark, monkeypatch):
    monkeypatch.setattr(selection, "bracket_shares", lambda _: (0.6, 0.61))
    df = make_distributions_df(spark, 3000)
    assert_same_rows(
        group_quantiles(df, "x", ["shape"], QUANTILES).table, numpy_quantiles(df), 1e-12
    )


def test_ungrouped_input_returns_one_row_even_when_empty(spark):
    assert_same_rows(
        group_quantiles(spark.range(0), "id", also=MOMENTS).table, [(0, *[None] * 5)]
    )
    assert_same_rows(
        group_quantiles(spark.range(3), "id", also=MOMENTS).table,
        [(3, 1.0, 1.0, 0.5, 1.0, 1.5)],
    )
    with pytest.raises(ValueError, match="probability"):
        group_quantiles(spark.range(3), "id", quantiles={"median": 50})


def test_box_stats_match_numpy(spark):
    df = make_distributions_df(spark, 10_000)
    expected = []
    for shape, rows in df.toPandas().dropna().groupby("shape"):
        x, (q1, median, q3) = rows.x, rows.x.quantile([0.25, 0.5, 0.75])
        inliers = x[x.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
        order_stats = (x.min(), q1, median, q3, x.max(), inliers.min(), inliers.max())
        expected.append(
            (shape, len(x), x.mean(), x.std(), *order_stats, len(x) - len(inliers))
        )
    assert_same_rows(box_stats(df, "x", ["shape"]), expected)
