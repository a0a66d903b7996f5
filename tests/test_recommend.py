"""Test item similarities and recommendations against dense NumPy reference implementations."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablelab.operators.recommend import Recommender, best_per_block
from tablelab.operators.similarity import (
    _sum_tiles,
    approx_item_similarity,
    item_similarity,
)
from tablelab.plans.movies import approx_movie_similarity, movie_similarity
from tablelab.session import MAX_ROWS_PER_TASK
from tablelab.workspace import stage
from tests.support import LARGE_DATA_CONF, assert_same_rows, physical_plan, settings


def make_ratings_and_catalog(spark, matrix: np.ndarray):
    """Build ratings and catalog DataFrames from a user-item matrix. Item IDs are ten times the column index."""
    users, items = np.nonzero(matrix)
    ratings = pd.DataFrame(
        {
            "user": users,
            "item": items * 10,
            "rating": matrix[users, items].astype(float),
        }
    )
    return spark.createDataFrame(ratings), spark.range(
        0, matrix.shape[1] * 10, 10
    ).toDF("item")


def cosine_similarities(matrix: np.ndarray) -> np.ndarray:
    normalized = matrix / np.maximum(np.linalg.norm(matrix, axis=0), 1)
    return normalized.T @ normalized


@pytest.fixture(scope="module")
def matrix() -> np.ndarray:
    """Return a ratings matrix where one user rates most items, every user rates one item and two items are unrated."""
    rng = np.random.default_rng(4)
    ratings = rng.integers(1, 6, (120, 23)) * (rng.random((120, 23)) < 0.06)
    ratings[0, :18], ratings[:, 5], ratings[:, [2, 22]] = 3, 4, 0
    return ratings


@pytest.mark.parametrize("block_size", [2048, 12, 5, 1])
def test_similarity_is_independent_of_block_size(spark, matrix, block_size):
    is_rated = (matrix > 0).astype(int)
    similarities = cosine_similarities(matrix)
    co_counts = np.triu(is_rated.T @ is_rated, k=1)
    expected = [
        (a * 10, b * 10, co_counts[a, b], similarities[a, b])
        for a, b in zip(*np.nonzero(co_counts))
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert_same_rows(
            item_similarity(*make_ratings_and_catalog(spark, matrix), block_size),
            expected,
        )


def test_similarity_aggregates_dense_ratings_in_chunks(spark):
    dense = np.random.default_rng(5).integers(1, 6, (3, 400))
    pairs = item_similarity(*make_ratings_and_catalog(spark, dense)).toPandas()
    assert len(pairs) == 400 * 399 // 2
    assert np.allclose(
        pairs.similarity,
        cosine_similarities(dense)[pairs.item_a // 10, pairs.item_b // 10],
        rtol=1e-12,
    )


@pytest.mark.parametrize(
    ("limits", "cells"),
    [({}, 10**6), (LARGE_DATA_CONF, 20)],
    ids=["few blocks", "many blocks"],
)
def test_recommendations_match_brute_force_scoring(spark, matrix, limits, cells):
    requests = {
        1: [0],
        2: [2],
        3: [1, 1, 20, 5],
        4: list(range(20)),
        5: list(range(23)),
        6: [99],
        7: [99, 19],
    }
    expected = []
    for request, picks in requests.items():
        known = sorted(set(picks) - {99})
        scores = cosine_similarities(matrix)[known].sum(axis=0)
        top_items = sorted(
            set(range(23)) - set(known),
            key=lambda item: (-round(scores[item], 9), item),
        )[:6]
        expected += [
            (request, rank, item * 10, scores[item])
            for rank, item in enumerate(top_items, start=1)
            if known
        ]
    picks = [
        (request, item * 10) for request, items in requests.items() for item in items
    ]
    ratings, catalog = make_ratings_and_catalog(spark, matrix)
    with settings(spark, limits):
        recommender = Recommender(item_similarity(ratings, catalog), catalog, cells)
        actual = recommender.recommend(
            spark.createDataFrame(picks, "request bigint, item bigint"), top_n=6
        )
        assert_same_rows(actual, expected)


def test_sparse_catalog_scales_with_pair_count_and_pads_with_zero_scores(spark):
    rng, n_items = np.random.default_rng(7), 100_000
    pairs = pd.DataFrame(
        np.sort(rng.integers(n_items, size=(150_000, 2))), columns=["item_a", "item_b"]
    )
    pairs = pairs.query("item_a < item_b").drop_duplicates()
    pairs["similarity"] = rng.choice([1e-12, 0.25, 0.5, 0.75], len(pairs))
    requests = {i: set(rng.integers(n_items, size=1 + i % 3)) for i in range(20_000)}
    requests |= {
        -1: set(range(40)),
        -2: {0, 2, 3},
        -3: set(pairs.nsmallest(3, "item_a").item_b),
    }
    picks = pd.DataFrame(
        [(key, item) for key, ids in requests.items() for item in ids],
        columns=["request", "item"],
    )
    recommender = Recommender(
        spark.createDataFrame(pairs),
        spark.range(n_items).toDF("item"),
        cells_per_task=8000,
    )
    degrees = np.bincount(
        pairs[["item_a", "item_b"]].to_numpy().ravel(), minlength=n_items
    )
    assert (
        recommender.routed(spark.createDataFrame(picks)).count()
        <= (degrees[picks.item] + 2).sum()
    )

    expected = []
    for request in range(-3, 60):
        scores, picked_items = np.zeros(n_items), list(requests[request])
        for picked_col, candidate_col in (("item_a", "item_b"), ("item_b", "item_a")):
            neighbors = pairs[pairs[picked_col].isin(picked_items)]
            np.add.at(scores, neighbors[candidate_col], neighbors.similarity)
        scores[picked_items] = -1
        top_items = np.argsort(-scores.round(9), kind="stable")[:6]
        expected += [
            (request, rank, item, scores[item])
            for rank, item in enumerate(top_items, start=1)
        ]
    actual = recommender.recommend(spark.createDataFrame(picks), top_n=6).toPandas()
    assert len(actual) == 6 * len(requests)
    assert_same_rows(
        list(actual.query("request < 60").itertuples(index=False)),
        expected,
        tolerance=1e-14,
    )


def make_recommender(
    spark, similarities: np.ndarray, cells_per_task: int = 2_000_000
) -> Recommender:
    """Build a recommender from a symmetric similarity matrix, using row indices as item IDs."""
    a, b = np.nonzero(np.triu(similarities, k=1))
    pairs = spark.createDataFrame(
        pa.table({"item_a": a, "item_b": b, "similarity": similarities[a, b]})
    )
    return Recommender(
        stage(pairs), spark.range(len(similarities)).toDF("item"), cells_per_task
    )


def reference_top_n(
    similarities: np.ndarray, requests: dict, top_n: int
) -> list[tuple]:
    expected = []
    for request, picked_items in requests.items():
        scores = similarities[sorted(set(picked_items))].sum(axis=0)
        scores[picked_items] = -1
        top_items = np.argsort(-scores.round(9), kind="stable")[:top_n]
        expected += [
            (request, rank, item, scores[item])
            for rank, item in enumerate(top_items, start=1)
        ]
    return expected


def make_requests_df(spark, requests: dict):
    rows = [
        (request, item)
        for request, picked_items in requests.items()
        for item in picked_items
    ]
    return spark.createDataFrame(rows, "request bigint, item bigint")


def test_low_scoring_candidates_are_pruned_before_merge(spark, monkeypatch):
    rng = np.random.default_rng(8)
    emitted_count = spark.sparkContext.accumulator(0)

    def spy_best_per_block(batches, **kwargs):
        for batch in best_per_block(batches, **kwargs):
            emitted_count.add(len(batch))
            yield batch

    similarities = np.triu(rng.random((300, 300)) ** 40, k=1)
    similarities += similarities.T
    requests = {i: rng.integers(300, size=3).tolist() for i in range(3000)}
    monkeypatch.setattr(
        "tablelab.operators.recommend.best_per_block", spy_best_per_block
    )
    actual = make_recommender(spark, similarities).recommend(
        make_requests_df(spark, requests), top_n=5
    )
    assert_same_rows(actual, reference_top_n(similarities, requests, 5))
    assert emitted_count.value < 7 * len(requests)


@pytest.mark.parametrize(
    "values", [[1e-12], [0.25, 0.5, 0.5 + 1e-12], np.linspace(0.7, 1, 500) ** 60]
)
def test_score_pruning_preserves_results_with_ties_nulls_and_duplicates(spark, values):
    rng = np.random.default_rng(9)
    similarities = np.triu(rng.choice(values, (200, 200)), k=1)
    # Items 0-9 have one close neighbor each, so they are not routed to every block. Item 10 has no neighbors.
    similarities[:11], similarities[range(10), range(20, 30)] = 0, max(values)
    similarities += similarities.T
    requests = {i: rng.integers(200, size=1 + i % 5).tolist() for i in range(2500)}
    requests |= {-1 - item: [item, item + 20] for item in range(10)}
    requests |= {None: [30, 7, 7], -20: list(range(190)), -21: [10]}
    recommender = make_recommender(spark, similarities)
    actual = recommender.recommend(
        make_requests_df(spark, requests | {-22: [None, 9999]}), top_n=3
    )
    assert "WindowGroupLimit [picked" in physical_plan(actual)
    assert_same_rows(
        actual, reference_top_n(similarities, requests, 3), tolerance=1e-14
    )
    assert recommender.recommend(make_requests_df(spark, {})).isEmpty()


@pytest.mark.parametrize(
    ("titles", "wanted"), [([], []), ([5], []), ([0, 5, 5], [(2, 1, 0, 0.0)])]
)
def test_picks_missing_from_catalog_get_no_zero_score_padding(spark, titles, wanted):
    pairs = spark.range(40).selectExpr(
        "id AS item_a", "99L AS item_b", "0.5D AS similarity"
    )
    catalog = spark.createDataFrame([(item,) for item in titles], "item bigint")
    assert_same_rows(
        Recommender(pairs, catalog).recommend(
            make_requests_df(spark, {1: [99], 2: [5, 99]})
        ),
        wanted,
    )


def test_backtest_scores_holdout_items_and_ranks_them_if_recommended(spark):
    pairs = [(0, 1, 0.5), (0, 2, 0.25), (1, 2, 0.125)]
    similarities = spark.createDataFrame(pairs, ["item_a", "item_b", "similarity"])
    recommender = Recommender(similarities, spark.range(4).toDF("item"))
    picks = spark.createDataFrame([(7, 0), (7, 1), (8, 0), (9, 0)], ["request", "item"])
    holdout = spark.createDataFrame([(7, 2), (8, 2), (9, 3)], ["request", "item"])
    expected = [(7, 2, 0.375, 1), (8, 2, 0.25, 2), (9, 3, 0.0, None)]
    assert_same_rows(recommender.backtest(picks, holdout, top_n=2), expected)


def make_chain_recommender(spark, cells_per_task: int) -> Recommender:
    """Build a recommender over 50 items in which only consecutive items are similar."""
    pairs = spark.range(49).selectExpr(
        "id AS item_a", "id + 1 AS item_b", "0.5D AS similarity"
    )
    return Recommender(pairs, spark.range(50).toDF("item"), cells_per_task)


@pytest.mark.parametrize("n_requests", [1000, 4000])
def test_partition_size_stays_bounded_as_requests_grow(spark, n_requests):
    picks = spark.range(n_requests).selectExpr("id AS request", "id % 50 AS item")
    with settings(
        spark, {MAX_ROWS_PER_TASK: 10_000, "spark.sql.shuffle.partitions": 2}
    ):
        recommendations = make_chain_recommender(spark, 4000).recommend(picks, top_n=5)
        partition_sizes = (
            recommendations.select(F.spark_partition_id()).toPandas().value_counts()
        )
    assert partition_sizes.sum() == 5 * n_requests and partition_sizes.max() < 1500


def test_large_backtest_aggregates_in_bounded_partitions(spark):
    picks = spark.range(3000).selectExpr("id AS request", "id % 49 + 1 AS item")
    holdout = picks.withColumn("item", F.col("item") - 1)
    with settings(spark, {MAX_ROWS_PER_TASK: 1000, "spark.sql.shuffle.partitions": 2}):
        backtest_df = make_chain_recommender(spark, 2000).backtest(
            picks, holdout, top_n=1
        )
        actual = backtest_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert len(actual) == 3000 and set(zip(actual["score"], actual["rank"])) == {
        (0.5, 1)
    }
    assert actual.task.value_counts().max() < 1000


def test_best_per_block_streams_batches_without_splitting_requests():
    cells = {
        "part": [2],
        "picked": [[0, 1, 2]],
        "candidate": [[9, 9, 9]],
        "similarity": [[0.5, 0.25, 0.125]],
    }
    picks = pa.table(
        {
            "part": np.full(3000, 3),
            "request": np.arange(3000) // 3,
            "item": np.arange(3000) % 3,
        }
    )
    unmatched_picks = pa.record_batch({"part": [5], "request": [0], "item": [0]})
    batches = [pa.record_batch(cells), *picks.to_batches(100), unmatched_picks]
    batch_iter = iter(batches)
    assert (
        len(next(best_per_block(batch_iter, blocks=5, top_n=2))) == 33
        and len(list(batch_iter)) == 30
    )
    actual = pa.Table.from_batches(
        list(best_per_block(iter(batches), blocks=5, top_n=2))
    )
    assert actual.to_pylist() == [
        {"request": request, "item": 9, "score": 0.875} for request in range(1000)
    ]


def test_recommendations_are_independent_of_arrow_batch_size(spark):
    picks = spark.range(60).selectExpr("id % 7 AS request", "id AS item")
    recommender = make_chain_recommender(spark, 50)
    expected = recommender.recommend(picks).collect()
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        assert_same_rows(recommender.recommend(picks), expected, tolerance=0)


def test_dense_tile_is_emitted_in_bounded_batches():
    entries = pa.StructArray.from_arrays(
        [np.arange(1000), np.full(1000, 2.0)], ["slot", "rating"]
    )
    user_batch = pa.record_batch(
        {"tile": [0], "a": pa.ListArray.from_arrays([0, 1000], entries)}
    )
    batch_sizes = [
        len(batch) for batch in _sum_tiles(iter([user_batch]), blocks=1, width=1000)
    ]
    assert sum(batch_sizes) == 1000 * 1001 // 2 and max(batch_sizes) <= 2**16


def assert_estimates_close(estimates: dict, exact: dict) -> None:
    similar_pairs = [pair for pair, similarity in exact.items() if similarity >= 0.1]
    assert all(0 < value <= 1 and exact[pair] > 0 for pair, value in estimates.items())
    assert np.mean([pair in estimates for pair in similar_pairs]) >= 0.9
    assert np.mean([exact[pair] >= 0.05 for pair in estimates]) >= 0.9
    assert (
        np.mean(
            [abs(value / exact[pair] - 1) <= 0.25 for pair, value in estimates.items()]
        )
        >= 0.9
    )


def test_approx_similarity_is_accurate_when_popular_items_are_sampled(spark):
    rng = np.random.default_rng(6)
    ratings = rng.integers(1, 6, (60_000, 12)) * (
        rng.random((60_000, 12)) < np.geomspace(0.005, 0.6, 12)
    )
    exact = {
        (a * 10, b * 10): value
        for (a, b), value in np.ndenumerate(cosine_similarities(ratings))
        if a < b
    }
    approx_df = approx_item_similarity(
        *make_ratings_and_catalog(spark, ratings), threshold=0.075, seed=1
    )
    estimates = {(a, b): value for a, b, value in approx_df.collect()}
    assert any(abs(value - exact[pair]) > 1e-4 for pair, value in estimates.items())
    assert_estimates_close(estimates, exact)


@pytest.mark.parametrize("source", ["odd_data", "small_data"])
def test_approx_movie_similarity_is_close_to_exact(spark, request, source):
    data_dir = request.getfixturevalue(source)
    exact = {
        (a, b): value for a, b, _, value in movie_similarity(spark, data_dir).collect()
    }
    estimates = {
        (a, b): value
        for a, b, value in approx_movie_similarity(spark, data_dir).collect()
    }
    assert_estimates_close(estimates, exact)
