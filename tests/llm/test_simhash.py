import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64

from tablelab.llm.components import connected_components
from tablelab.llm.pigeonring import SegmentRing, find_near_duplicate_edges
from tablelab.llm.queries import near_duplicate_groups
from tablelab.llm.simhash import SimHashDuplicates
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    physical_plan,
    read_rows,
    settings,
)


def reference_fingerprint(text: str | None) -> int:
    words = [
        "".join(c.lower() if c.isascii() else c for c in word)
        for word in split_words(text)
    ]
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_clusters(
    fingerprints: set[int], max_distance: int
) -> dict[int, frozenset]:
    clusters = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and right not in clusters[left]:
            clusters |= dict.fromkeys(
                clusters[left] | clusters[right], clusters[left] | clusters[right]
            )
    return clusters


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    docs = [
        (row["doc_id"], reference_fingerprint(row["text"]))
        for row in read_rows(corpus, "documents")
    ]
    clusters = reference_clusters({fingerprint for _, fingerprint in docs}, 2)

    def min_doc_id(fingerprint: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other in docs
                if doc_id is not None and other in clusters[fingerprint]
            ),
            default=None,
        )

    expected = [
        (doc_id, f"{fingerprint:016x}", min_doc_id(fingerprint))
        for doc_id, fingerprint in docs
    ]
    assert_same_rows(near_duplicate_groups(spark, corpus), expected)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_pigeonring_filter_keeps_all_near_pairs_and_prunes_distant_pairs(distance):
    ring = SegmentRing(distance)
    near_diffs = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), distance)],
        np.uint64,
    )
    assert ring.viable(near_diffs).all()
    assert np.any(
        [near_diffs & ~np.uint64(mask) == 0 for mask in ring.free_masks()], axis=0
    ).all()
    same_bucket_diffs = np.random.default_rng(1).integers(
        0, 2**64, 5000, np.uint64
    ) & np.uint64(ring.free_masks()[0])
    assert distance == 0 or ring.viable(same_bucket_diffs).mean() < (
        1.01 if distance == 1 else 0.05
    )


@pytest.mark.parametrize(("distance", "max_bucket"), [(2, 1000), (2, 1), (3, 1)])
def test_splitting_oversized_buckets_preserves_connectivity(
    spark, distance, max_bucket
):
    rng = random.Random(1)
    # These initial values differ only within two segments, so they produce one oversized bucket.
    values = {-(2**63) + rng.getrandbits(19) for _ in range(600)}
    for _ in range(30):
        value = rng.getrandbits(63)
        for _ in range(10):
            values.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 4)))
            )
    fingerprints = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 97}):
        actual = connected_components(
            find_near_duplicate_edges(fingerprints, distance, max_bucket)
        )
    clusters = reference_clusters(values, distance)
    assert_same_rows(
        actual,
        [
            (value, min(cluster))
            for value, cluster in clusters.items()
            if value != min(cluster)
        ],
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain_edges = spark.range(100).selectExpr("id", "id + 1 AS next")
    star_edges = spark.range(1000, 3000).selectExpr("id", "5000L")
    expected = [(node, 0) for node in range(1, 101)] + [
        (node, 1000) for node in [*range(1001, 3000), 5000]
    ]
    assert_same_rows(connected_components(chain_edges.union(star_edges)), expected)


def test_deduplication_keeps_one_row_per_group(spark, any_size):
    long_text, other_text = prose(1, 4000), prose(2)
    pairs = [
        (5, long_text),
        (3, f"{long_text} more"),
        (4, long_text.upper()),
        (None, long_text),
        (8, other_text),
        (8, other_text),
    ]
    pairs += [(8, prose(3)), (None, prose(4)), (None, prose(4)), (10, None), (9, " ")]
    docs = with_conflicting_columns(
        make_documents_df(spark, [make_document(*pair) for pair in pairs])
    )
    deduplicated_df = SimHashDuplicates().drop(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [
        (3, f"{long_text} more"),
        (8, other_text),
        (8, prose(3)),
        (None, prose(4)),
        (9, " "),
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)
    assert {row.component_id for row in SimHashDuplicates().groups(docs).collect()} == {
        3,
        8,
        9,
        None,
    }


def test_texts_are_shuffled_once_after_map_side_deduplication(spark):
    docs = spark.range(50, numPartitions=2).selectExpr(
        "id AS doc_id", "string(id) AS text"
    )
    with settings(spark, LARGE_DATA_CONF):
        operators = re.findall(
            r"Exchange|Partial|Range", physical_plan(SimHashDuplicates().drop(docs))
        )
    assert operators[: operators.index("Range")] == ["Exchange", "Partial"]
