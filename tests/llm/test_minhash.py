"""Test MinHash clusters against a brute-force all-pairs comparison, and each filter against its guaranteed bound."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelab.llm import minhash
from tablelab.llm.collisions import ParityBitmaps, SkipMerger
from tablelab.llm.minhash import MinHashDuplicates
from tablelab.llm.minhash_sql import DUPLICATE_GROUPS_SQL
from tablelab.llm.postings import PostingLists, compute_prefixes, merge_posting_lists
from tablelab.llm.queries import minhash_duplicate_groups
from tablelab.llm.shingle_sets import Shingler, match_threshold, parity_bitmap
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    prose,
    make_df_from_texts,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, physical_plan, settings

SHINGLER = Shingler(3, 128, 42)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"w{rng.getrandbits(40)}"
    return " ".join(words)


def brute_force_clusters(texts: list[str]) -> list[tuple]:
    shingles = [
        set(zip(words, words[1:], words[2:]))
        for words in (text.encode().lower().split() for text in texts)
    ]
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if cluster_ids[a] != cluster_ids[b] and 100 * len(
            shingles[a] & shingles[b]
        ) >= 85 * len(shingles[a] | shingles[b]):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return [
        (doc_id, len(shingles[doc_id]), cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def test_query_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        minhash_duplicate_groups(spark, corpus), corpus, DUPLICATE_GROUPS_SQL
    )


def test_near_threshold_and_transitive_duplicates_match_brute_force(spark, any_size):
    rng, chain = random.Random(1), [prose(2, 100)]
    variants = [
        apply_random_edits(prose(1, 150), rng.randint(1, 6), rng) for _ in range(90)
    ]
    near_duplicates = variants + [
        apply_random_edits(rng.choice(variants), rng.randint(0, 5), rng)
        for _ in range(90)
    ]
    while len(chain) < 20:
        chain.append(apply_random_edits(chain[-1], 2, rng))
    texts = rng.sample(near_duplicates + chain, 200)
    expected = brute_force_clusters(texts)
    assert 20 < sum(row[3] for row in expected) < 150
    assert_same_rows(
        MinHashDuplicates(3, 0.85, block_size=24).groups(
            make_df_from_texts(spark, texts)
        ),
        expected,
    )


def test_similarity_threshold_is_exact_and_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{pos}" for pos in range(n + 2))
        for prefix, n in zip("aabb", (2000, 1700, 2000, 1699))
    ]
    expected = [
        (0, 2000, 0, True),
        (1, 1700, 0, False),
        (2, 2000, 2, True),
        (3, 1699, 3, True),
    ]
    assert_same_rows(
        MinHashDuplicates(3, 0.85).groups(make_df_from_texts(spark, texts)), expected
    )


def test_drop_keeps_one_row_per_group_and_all_blank_texts(spark):
    texts = [
        prose(1, 300),
        f"{prose(1, 300).upper()} More.",
        prose(2),
        "Two words",
        "two\tWORDS",
        "",
        " ",
        None,
    ]
    rows = [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*rows, rows[0], make_document(None, prose(3))])
    )
    deduplicated_df = MinHashDuplicates().drop(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(doc_id, texts[doc_id]) for doc_id in (0, 2, 3, 5, 6, 7)],
    )


def test_signature_collisions_follow_binomial_distribution():
    rng = np.random.default_rng(1)
    pools = (
        rng.integers(2**64, size=size, dtype=np.uint64)
        for size in [40] * 2000 + [4000] * 200
    )
    pairs = (
        (pool[len(pool) * 3 // 40 :], pool[: -len(pool) * 3 // 40]) for pool in pools
    )
    match_counts = [
        np.sum(SHINGLER.signature(np.sort(left)) == SHINGLER.signature(np.sort(right)))
        for left, right in pairs
    ]
    assert np.mean(match_counts) == pytest.approx(128 * 0.85, abs=0.3) and np.var(
        match_counts
    ) == pytest.approx(16.32, rel=0.1)
    assert min(match_counts) >= match_threshold(128, 0.85, 1e-6) == 87
    assert [match_threshold(2, 0.5, miss_prob) for miss_prob in (0.2, 0.25, 0.75)] == [
        0,
        1,
        2,
    ]


def test_skip_merger_matches_exhaustive_count():
    rng = np.random.default_rng(2)
    centers = rng.integers(256, size=(3, 128))[rng.integers(3, size=200)]
    signatures = np.where(
        rng.random((200, 128)) < rng.random((200, 1)) / 2,
        rng.integers(4, size=(200, 128)),
        centers,
    )
    left, right = np.triu_indices(200, 1)
    expected = (signatures[left] == signatures[right]).sum(axis=1) >= 87
    assert (
        expected.any()
        and (
            SkipMerger(signatures.astype(np.uint8), 87).reach_threshold(left, right)
            == expected
        ).all()
    )


def test_parity_bitmaps_give_lower_bound_on_set_difference():
    pool = np.random.default_rng(3).integers(2**64, size=90_000, dtype=np.uint64)
    sizes = np.array([1, 30, 33, 250, 256, 257, 280, 85_000, 90_000])
    left, right = np.triu_indices(len(sizes), 1)
    lower_bounds = ParityBitmaps(
        [parity_bitmap(pool[:size]) for size in sizes]
    ).least_differences(left, right)
    exact_diffs = sizes[right] - sizes[left]
    is_similar = sizes[left] > 0.85 * sizes[right]
    assert (lower_bounds <= exact_diffs).all() and (
        lower_bounds[is_similar] >= 0.7 * exact_diffs[is_similar]
    ).all()


@pytest.mark.parametrize("tasks", [2, 40], ids=["light tokens", "heavy tokens"])
def test_signatures_above_threshold_share_a_prefix_token(spark, tasks):
    rng = np.random.default_rng(4)
    values = np.where(
        rng.random((150, 64)) < rng.random((150, 1)), rng.integers(1, 400, (150, 64)), 0
    )
    rows = list(enumerate((values * 64 + np.arange(64)).tolist()))
    with settings(spark, {"spark.sql.shuffle.partitions": tasks}):
        prefix_rows = compute_prefixes(
            spark.createDataFrame(rows, "node long, signature array<long>"), 150, 64, 45
        ).collect()
    tokens = {row.node: set(row.prefix) for row in prefix_rows}
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(150), 2)
        if np.sum(values[a] == values[b]) >= 45
    ]
    assert similar_pairs and all(tokens[a] & tokens[b] for a, b in similar_pairs)
    assert len(tokens) < 100 and max(map(len, tokens.values())) <= 20


def test_tiles_are_bounded_and_skip_pairs_within_large_group(spark):
    columns = (
        "id AS node",
        "least(id, 60) AS group",
        "id AS typical",
        "array(7L) AS prefix",
    )
    posting_lists = PostingLists(
        spark.range(3000).selectExpr(*columns), block_size=50, seed=0
    )
    block_tiles, pair_tiles = (
        [
            set(row[1])
            for row in tiles.groupBy("tile").agg(F.collect_list("node")).collect()
        ]
        for tiles in (posting_lists.blocks(), posting_lists.block_pairs())
    )
    assert (
        posting_lists.scatter() == 60
        and sum(map(len, block_tiles)) < 3060
        and all(2999 in tile for tile in block_tiles)
    )
    assert max(map(len, pair_tiles)) < 150 and sum(map(len, pair_tiles)) < 4 * 3000
    assert all(
        len(set().union(*(tile for tile in pair_tiles if node in tile))) == 3000
        for node in range(60)
    )


@pytest.mark.parametrize("copies", [500, 2000])
def test_near_duplicates_are_tiled_once_not_per_token(spark, copies):
    prefix_expr = "filter(sequence(1L, 40L), token -> id = 0 OR pmod(hash(id, token), 10) > 0) AS prefix"
    merged_df = merge_posting_lists(
        spark.range(copies).selectExpr("id AS node", prefix_expr, "-id AS typical")
    )
    tiles = (
        PostingLists(
            merged_df.withColumn("group", F.col("node")), block_size=50, seed=0
        )
        .blocks()
        .toPandas()
    )
    assert tiles.node.nunique() == copies and len(tiles) < 1.05 * copies


def test_merge_posting_lists_preserves_pairs_and_keeps_dissimilar_lists_separate(spark):
    rng = random.Random(5)
    before = {
        node: set(rng.sample(range(node // 20 * 9, node // 20 * 9 + 12), 7))
        for node in range(100)
    }
    before |= {node: {100 + node % 10} for node in range(100, 200)} | {
        200: set(range(100, 110)),
        201: {999},
    }
    rows = [(node, sorted(tokens), node) for node, tokens in before.items()]
    merged_rows = merge_posting_lists(
        spark.createDataFrame(rows, "node long, prefix array<long>, typical long")
    ).collect()
    after = {row.node: set(row.prefix) for row in merged_rows}
    assert all(
        after[a] & after[b] for a, b in combinations(before, 2) if before[a] & before[b]
    )
    assert (
        all(after[node] == before[node] for node in range(100, 201))
        and 201 not in after
    )
    assert sum(len(after[node]) for node in range(100)) < 500


def test_verifies_few_candidate_pairs_without_shuffling_other_texts(spark, monkeypatch):
    texts_df = spark.range(1000).selectExpr(
        "id AS node", "concat('text number ', id DIV 2) AS text"
    )
    candidates_df = spark.createDataFrame(
        [(1, 1, 0), (2, 2, 1)], "group long, node long, other long"
    )
    monkeypatch.setattr(minhash, "checkpoint", lambda df: df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        edges_df = MinHashDuplicates()._confirmed(candidates_df, texts_df)
        shuffles = re.findall(r"Exchange hashpartitioning\(.*", physical_plan(edges_df))
        assert_same_rows(edges_df, [(1, 0)])
    assert shuffles and all("salt" in shuffle for shuffle in shuffles)


@pytest.mark.parametrize(
    "chosen", [{"coordinates": 100}, {"similarity": 0.01}, {"similarity": 1.5}]
)
def test_rejects_invalid_parameters(chosen):
    with pytest.raises(ValueError, match="coordinates"):
        MinHashDuplicates(**chosen)
