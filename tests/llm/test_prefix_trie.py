"""Test the prefix trie against a tuple-based reference implementation. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablelab.llm import prefix_trie
from tablelab.llm.prefix_trie import build_prefix_trie
from tablelab.llm.trie_shard import shard_pieces, sort_paths
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, read_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def group_ordered_turns(rows: list[tuple]) -> dict[int, tuple]:
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {
        key: tuple(turn[2:] for turn in sorted(group))
        for key, group in turns.items()
        if key is not None
    }


def reference_trie(paths: dict[int, tuple]) -> list[tuple]:
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            children[path[:depth]] |= {path[: depth + 1]} - {path[:depth]}

    def subtree(node: tuple) -> list[tuple]:
        return [
            node,
            *(subnode for child in children[node] for subnode in subtree(child)),
        ]

    return [
        (
            ids[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(ids),
            len(children[node]),
            sum(not children[subnode] for subnode in subtree(node)),
            sum(
                (len(members[subnode]) - 1) * len(subnode[-1][1].encode())
                for subnode in subtree(node)
                if subnode
            ),
            hashlib.sha256(
                ",".join(str(key) for key in ids if paths[key] == node).encode()
            ).hexdigest(),
        )
        for node, ids in members.items()
    ]


def make_edge_case_turns() -> list[tuple]:
    """Build conversations where a third are identical and the rest have gaps, ties, duplicates and long prefixes."""
    rng, rows = random.Random(5), []
    for conv_id in range(-20, 160):
        if conv_id % 3 == 0:
            rows += [(conv_id, turn, "user", "é" * turn) for turn in range(3)]
            continue
        rows += [
            (conv_id, turn - 99, "system", f"rule {turn}")
            for turn in range(rng.choice([0, 0, 7, 8, 16, 35]))
        ]
        for turn in range(rng.randint(0, 5)):
            choices = (
                [turn, turn, turn, 0, None],
                ["user", "user", "", None],
                ["", None, "é", "😀"],
            )
            rows.append((conv_id, *map(rng.choice, choices)))
    rows += [
        (200, 0, "ab", "c"),
        (201, 0, "a", "bc"),
        (2**62, 0, "user", "x" * 300_000),
        (None, 0, "user", "lost"),
    ]
    return rows + rows[::17]


@pytest.mark.parametrize("turns_per_shard", [1, 23, 10**6])
def test_trie_is_independent_of_shard_boundaries(spark, turns_per_shard):
    turns = with_conflicting_columns(
        spark.createDataFrame(make_edge_case_turns(), TURNS_SCHEMA)
    )
    extra_ids = [(-50,), (0,), (999,), (None,)]
    trie = build_prefix_trie(
        turns,
        spark.createDataFrame(extra_ids, "conv_id int"),
        turns_per_shard=turns_per_shard,
    )
    assert_same_rows(
        trie.with_end_digests(),
        reference_trie(
            {-50: (), 999: ()} | group_ordered_turns(make_edge_case_turns())
        ),
    )


@pytest.mark.parametrize(
    ("turns_per_segment", "turns_per_shard"), [(1, 10**6), (3, 23)]
)
def test_trie_is_independent_of_segment_size(spark, turns_per_segment, turns_per_shard):
    turns = spark.createDataFrame(make_edge_case_turns(), TURNS_SCHEMA)
    extra_ids = spark.createDataFrame([(0,), (999,)], "conv_id int")
    trie = build_prefix_trie(
        turns,
        extra_ids,
        turns_per_shard=turns_per_shard,
        turns_per_segment=turns_per_segment,
    )
    assert_same_rows(
        trie.with_end_digests(),
        reference_trie({999: ()} | group_ordered_turns(make_edge_case_turns())),
    )


def test_oversized_conversation_is_split_across_tasks(spark, any_size, monkeypatch):
    def size_limited_shard_pieces(paths, boundaries):
        if sum(map(len, paths["costs"].to_pylist())) > 20 + 8:
            raise MemoryError
        return shard_pieces(paths, boundaries)

    monkeypatch.setattr(prefix_trie, "shard_pieces", size_limited_shard_pieces)
    # Conversation 1 ends on a segment boundary, 2 and 3 have two segments swapped, and 4 is one duplicated row.
    texts = {
        7: "ab" * 50,
        1: "ab" * 32,
        2: "a" * 8 + "b" * 8 + "c" * 20,
        3: "b" * 8 + "a" * 8 + "c" * 20,
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, chars in texts.items()
        for turn, text in enumerate(chars)
    ]
    rows += [(4, None, "user", "a")] * 60
    trie = build_prefix_trie(
        spark.createDataFrame(rows, TURNS_SCHEMA),
        turns_per_shard=20,
        turns_per_segment=8,
    )
    assert_same_rows(trie.with_end_digests(), reference_trie(group_ordered_turns(rows)))


def test_duplicate_conversations_are_spread_across_tasks(spark, any_size):
    trie = build_prefix_trie(
        spark.createDataFrame(make_edge_case_turns(), TURNS_SCHEMA), turns_per_shard=40
    )
    member_lists = [row.members for row in trie.ends.collect()]
    assert sorted(member for members in member_lists for member in members) == sorted(
        group_ordered_turns(make_edge_case_turns())
    )
    assert max(map(len, member_lists)) <= 10
    assert_same_rows(
        trie.with_end_digests(),
        reference_trie(group_ordered_turns(make_edge_case_turns())),
    )


def test_sample_conversations_match_reference(spark, small_data):
    rows = [tuple(row.values()) for row in read_rows(small_data, "conversations")]
    trie = build_prefix_trie(spark.read.parquet(f"{small_data}/conversations.parquet"))
    assert_same_rows(trie.with_end_digests(), reference_trie(group_ordered_turns(rows)))


def test_empty_turns_produce_at_most_a_root_node(spark):
    no_turns = spark.createDataFrame([], TURNS_SCHEMA)
    assert build_prefix_trie(no_turns).with_end_digests().collect() == []
    trie = build_prefix_trie(no_turns, spark.range(3, 6).toDF("conv_id"))
    assert_same_rows(trie.with_end_digests(), reference_trie({3: (), 4: (), 5: ()}))


def test_handles_skewed_conversation_lengths(spark):
    text_expr = "string(if(id = 40001, -1, turn)) AS text"
    long_df = spark.range(60_000).selectExpr(
        "id % 2 AS conv_id", "id DIV 2 AS turn", text_expr
    )
    short_df = spark.range(2, 20_000).selectExpr("id", "0", "'0'")
    nodes = build_prefix_trie(
        long_df.union(short_df).withColumn("role", F.lit("user")), cost=F.lit(1)
    ).nodes
    assert nodes.count() == 1 + 20_000 + 2 * 10_000
    expected = [(0, 0, None, 20_000, 1, 2, 19_999 + 19_999), (0, 20_000, 0, 2, 2, 2, 1)]
    assert_same_rows(nodes.filter("depth IN (0, 20000)"), expected)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([0, 6, 8, 15, 32]), st.lists(st.integers(0, 1), max_size=4)
        ),
        min_size=1,
    )
)
def test_sort_paths_matches_lexicographic_sort(path_specs):
    paths = [[0] * prefix_length + suffix for prefix_length, suffix in path_specs]
    order, lcp_lengths = sort_paths(
        np.array(sum(paths, []), int), np.array(list(map(len, paths)))
    )
    assert list(order) == sorted(range(len(paths)), key=paths.__getitem__)
    assert list(lcp_lengths[1:]) == [
        len(commonprefix([paths[a], paths[b]])) for a, b in zip(order, order[1:])
    ]
