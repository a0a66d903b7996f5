"""Test fill-in-the-middle against string-slicing and SQL references, and check that it round-trips exactly."""

import hashlib
import random
import re

import pytest

from tablelab.llm.fill_in_middle import FillInMiddle
from tablelab.llm.fill_in_middle_sql import FILL_IN_MIDDLE_SQL
from tablelab.llm.piece_table import Piece, PieceTable, invert_permutation
from tablelab.llm.queries import fill_in_middle_round_trip
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df_from_texts,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, physical_plan

# Synthetic fragments, including partial sentinels and the characters adjacent to the ASCII letter ranges.
TEXT_FRAGMENTS = [*"<>PSM @[`{\n\0éß日😀́", "<P", "S>", "<M", "word", "Zz", "<S>"]


def reference_fim_split(doc_id: int, text: str) -> tuple:
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    hashes = [int(digest[offset : offset + 8], 16) for offset in (0, 8, 16, 24)]
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    if not text or re.search("<[PSM]>", text) or hashes[2] % 100 >= 90:
        return doc_id, len(tokens), "plain", None, None, text
    start, end = sorted(value % (len(tokens) + 1) for value in hashes[:2])
    prefix, middle, suffix = (
        "".join(part) for part in (tokens[:start], tokens[start:end], tokens[end:])
    )
    if hashes[3] % 100 < 20:
        return (
            doc_id,
            len(tokens),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        doc_id,
        len(tokens),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def make_random_texts() -> list[str]:
    rng = random.Random(3)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12))) for _ in range(3000)
    ]


def test_query_matches_reference_sql(spark, corpus):
    actual = fill_in_middle_round_trip(spark, corpus)
    assert "Exchange" not in physical_plan(actual)
    assert_matches_sql(actual, corpus, FILL_IN_MIDDLE_SQL)


def test_output_matches_reference_slicing(spark):
    texts = [*EDGE_CASE_TEXTS, *make_random_texts()]
    docs = with_conflicting_columns(make_df_from_texts(spark, texts)).selectExpr(
        "*", "1 AS form", "2 AS output", "3 AS _fields"
    )
    actual = (
        FillInMiddle()
        .transform(docs)
        .where("_fields = 3 AND output_sha256 = sha2(output, 256)")
    )
    expected = [
        reference_fim_split(doc_id, text or "") for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        actual.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output"),
        expected,
    )


@pytest.mark.parametrize(
    "infilling",
    [FillInMiddle(), FillInMiddle(100, 50, 7, ("<|前|>", "<|middle|>", "⟦suffix⟧"))],
)
def test_restores_text_from_output_and_form_only(spark, infilling):
    texts = [*EDGE_CASE_TEXTS, *make_random_texts()]
    transformed_df = infilling.transform(make_df_from_texts(spark, texts)).select(
        "doc_id", "output", "form"
    )
    actual = (
        infilling.restore(transformed_df)
        .where("restored_sha256 = sha2(restored, 256)")
        .select("doc_id", "restored")
    )
    assert_same_rows(
        actual, [(doc_id, text or "") for doc_id, text in enumerate(texts)]
    )


def test_form_rates_match_config_and_split_points_depend_on_seed(spark):
    docs = make_df_from_texts(spark, ["one two three four five six seven"] * 4000)
    first, second = (
        FillInMiddle(50, 30, seed).transform(docs).toPandas() for seed in (1, 2)
    )
    form_rates = first.form.value_counts(normalize=True).to_dict()
    assert form_rates == pytest.approx(
        {"plain": 0.5, "psm": 0.35, "spm": 0.15}, abs=0.03
    )
    assert (first.output != second.output).mean() > 0.7


def test_restore_returns_null_when_output_does_not_match_form(spark):
    malformed_rows = [
        ("<P>a<S>b<M>c", "spm"),
        ("<P>a<S>b", "psm"),
        ("x<P><S><M>", "psm"),
        (None, "psm"),
        ("", "?"),
        ("", None),
    ]
    df = spark.createDataFrame(
        [*malformed_rows, (None, "plain")], "output string, form string"
    )
    assert_same_rows(
        FillInMiddle().restore(df).select("restored"),
        [(None,)] * len(malformed_rows) + [("",)],
    )


@pytest.mark.parametrize(
    "sentinels", [("p", "p", "s"), ("##", "m", "s"), ("ab", "bc", "s"), ("", "m", "s")]
)
def test_rejects_sentinels_that_can_overlap(sentinels):
    with pytest.raises(ValueError, match="ambiguous"):
        FillInMiddle(sentinels=sentinels)


def test_piece_table_edits_change_only_descriptors():
    original = PieceTable.of("añob".encode(), b"[]")
    edited = original.cut(0, 3).insert(1, Piece(1, 0, 2))
    permuted = edited.take([2, 0, 1])
    assert (original.text(), edited.text(), permuted.text()) == (
        "añob",
        "añ[]ob",
        "obañ[]",
    )
    assert (
        permuted.buffers is original.buffers
        and permuted.take(invert_permutation([2, 0, 1])) == edited
    )
    assert permuted.sha256() == hashlib.sha256("obañ[]".encode()).hexdigest()
    with pytest.raises(ValueError, match="outside"):
        edited.cut(0, 4)
