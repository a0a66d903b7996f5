import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablelab.llm.fingerprints import (
    add_sketch,
    downsample_sketch,
    containment,
    estimate_corpus_containment,
    compute_fingerprint,
    fingerprint_containment,
    merge_sketches,
    merge_all_sketches,
    sketch_to_hex,
)
from tablelab.llm.queries import benchmark_containment
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    make_df_from_texts,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, read_rows


def shingles(text: str | None) -> set[bytes]:
    normalized = " ".join(split_words(text)).encode()
    return {
        normalized[start : start + 16] for start in range(max(len(normalized) - 15, 1))
    } - {b""}


def reference_sketch(text: str | None) -> set[int]:
    return {
        value
        for shingle in shingles(text)
        if (value := xxh64_intdigest(shingle, 42) % 2**63) < 2**63 // 16
    }


def make_sketched_pair(spark, text_a: str | None, text_b: str | None, fraction: float):
    pair_df = spark.createDataFrame([(text_a, text_b)], "one string, other string")
    return add_sketch(add_sketch(pair_df, "one", "a", fraction), "other", "b", fraction)


def test_unsampled_sketch_has_one_hash_per_distinct_shingle(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rows = (
        add_sketch(
            with_conflicting_columns(make_df_from_texts(spark, texts)), fraction=1
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [len(row.sketch) for row in rows] == [len(shingles(text)) for text in texts]
    assert len({tuple(row.sketch) for row in rows}) == len(
        {frozenset(shingles(text)) for text in texts}
    )


def test_empty_input_produces_empty_output(spark):
    assert add_sketch(make_df_from_texts(spark, [])).select("sketch").collect() == []


@pytest.mark.parametrize(("fraction", "tolerance"), [(1, 1e-12), (1 / 8, 0.12)])
def test_estimates_containment_of_short_text_in_100x_longer_text(
    spark, fraction, tolerance
):
    short_text = f"{prose(1, 400)} {prose(2, 200)}"
    long_text = f"{prose(3, 30_000)} {prose(1, 400)} {prose(4, 30_000)}"
    expected = len(shingles(short_text) & shingles(long_text)) / len(
        shingles(short_text)
    )
    actual = (
        make_sketched_pair(spark, short_text, long_text, fraction)
        .select(containment("a", "b"), containment("b", "a"))
        .first()
    )
    assert actual[0] == pytest.approx(expected, abs=tolerance) and actual[1] < 0.01


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = split_words(prose(1, 900))
    pair_df = make_sketched_pair(
        spark, " ".join(words[:508]), " ".join(words[500:]), 1 / 4
    )
    sketched_df = add_sketch(pair_df, F.lit(" ".join(words)), "whole", 1 / 16)
    merged, expected, hex_sketch = sketched_df.select(
        downsample_sketch(merge_sketches("a", "b"), 1 / 16),
        "whole",
        sketch_to_hex("whole"),
    ).first()
    assert merged == expected and max(expected) < 2**63 / 16
    assert hex_sketch == "".join(f"{value:016x}" for value in expected)


def test_containment_of_empty_sketch_is_null(spark):
    pair_df = make_sketched_pair(spark, None, prose(1), 1)
    assert tuple(
        pair_df.select(containment("a", "b"), containment("b", "a")).first()
    ) == (None, 0.0)


def test_estimates_containment_in_merged_corpus_sketch(spark, any_size):
    corpus_texts = [prose(i) for i in range(30)]
    texts = [
        corpus_texts[3],
        f"{corpus_texts[4]} {prose(99)} {corpus_texts[5]}",
        prose(98),
        None,
    ]
    corpus_shingles = set().union(*map(shingles, corpus_texts))
    expected = [
        len(shingles(text) & corpus_shingles) / len(shingles(text)) if text else None
        for text in texts
    ]
    query_df, corpus_df = (
        add_sketch(make_df_from_texts(spark, rows), fraction=1)
        for rows in (texts, corpus_texts)
    )
    assert_same_rows(
        estimate_corpus_containment(
            query_df.union(query_df), merge_all_sketches(corpus_df)
        ),
        list(enumerate(expected)),
    )


def test_sketch_matches_reference_at_every_text_length(spark):
    texts = [*EDGE_CASE_TEXTS, *(prose(length, length) for length in range(1, 200))]
    expected = [
        (doc_id, sorted(reference_sketch(text))) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        add_sketch(make_df_from_texts(spark, texts)).select("doc_id", "sketch"),
        expected,
    )


def test_computes_containment_from_fingerprints_only(spark):
    texts = [prose(i, 1 + i % 20) for i in range(60)]
    pairs = [
        (text, other)
        for text in texts
        for other in (text, f"{text[:-1]} and so on", prose(-99, 7))
    ]
    actual = spark.createDataFrame(pairs, ["a", "b"]).select(
        "*", fingerprint_containment(compute_fingerprint("a"), compute_fingerprint("b"))
    )
    sketches = (
        (left, right, reference_sketch(left), reference_sketch(right))
        for left, right in pairs
    )
    assert_same_rows(
        actual,
        [
            (x, y, len(a & b) / len(a) if a else float(x == y))
            for x, y, a, b in sketches
        ],
    )


def test_detects_short_duplicates_in_corpus_unless_sketch_is_empty(spark):
    texts = [prose(i, 1 + i % 20) for i in range(60)]
    sketched_df = add_sketch(make_df_from_texts(spark, texts))
    expected = [
        (doc_id, 1.0 if reference_sketch(text) else None)
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        estimate_corpus_containment(sketched_df, merge_all_sketches(sketched_df)),
        expected,
    )


def test_unsampled_shingles_of_long_text_do_not_reduce_containment(spark):
    long_text = prose(1, 2000)
    excerpts_df = add_sketch(
        make_df_from_texts(
            spark,
            [
                " ".join(split_words(long_text)[start : start + 6])
                for start in range(0, 400, 10)
            ],
        )
    )
    pairwise_rows = (
        add_sketch(excerpts_df, F.lit(long_text), "book")
        .select("doc_id", containment("sketch", "book"))
        .collect()
    )
    assert {score for _, score in pairwise_rows} == {1.0, None}
    assert_same_rows(
        estimate_corpus_containment(
            excerpts_df,
            merge_all_sketches(add_sketch(make_df_from_texts(spark, [long_text]))),
        ),
        pairwise_rows,
    )


def test_merged_sketches_of_short_chunks_match_full_text_sketch(spark):
    word_lists = [split_words(prose(length, length)) for length in range(11, 200, 3)]
    docs = spark.createDataFrame(
        [tuple(map(" ".join, (words[:10], words[3:], words))) for words in word_lists],
        list("abc"),
    )
    for col_name in "abc":
        docs = add_sketch(docs, col_name, col_name)
    assert all(
        merged == expected
        for merged, expected in docs.select(merge_sketches("a", "b"), "c").collect()
    )


def test_benchmark_containment_uses_all_corpus_hashes(spark, corpus, any_size):
    corpus_hashes = set().union(
        *(reference_sketch(row["text"]) for row in read_rows(corpus, "documents"))
    )
    items = [
        (row["item_id"], reference_sketch(row["text"]))
        for row in read_rows(corpus, "benchmark")
    ]
    expected = [
        (item_id, len(sketch & corpus_hashes) / len(sketch) if sketch else None)
        for item_id, sketch in items
    ]
    assert_same_rows(benchmark_containment(spark, corpus), expected)
