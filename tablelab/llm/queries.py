"""Queries that run each operator on the full ``documents`` table and return one summary row per document or benchmark item."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.fill_in_middle import FillInMiddle
from tablelab.llm.fingerprints import (
    add_sketch,
    estimate_corpus_containment,
    merge_all_sketches,
)
from tablelab.llm.language_id import fit_language_model, identify_language
from tablelab.llm.minhash import MinHashDuplicates
from tablelab.llm.mixing import SourceMix
from tablelab.llm.pii import PII_KINDS, find_pii
from tablelab.llm.quality_classifier import fit_quality_model, score_quality
from tablelab.llm.quality_rules import evaluate_quality_rules
from tablelab.llm.sentence_pieces import encode_pieces
from tablelab.llm.simhash import SimHashDuplicates
from tablelab.llm.token_shards import (
    fetch_documents,
    read_token_shards,
    write_token_shards,
)
from tablelab.llm.toxicity import fit_toxicity, score_toxicity
from tablelab.operators.ordering import number_rows
from tablelab.workspace import new_temp_path

WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 1
PIECE_MODEL = "piece_bpe_32k.model"

SIMHASH_DEDUP = SimHashDuplicates(shingle_words=3, max_distance=2)
MINHASH_DEDUP = MinHashDuplicates(shingle_words=3, similarity=0.85)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def build_cyclic_weight_mix(docs: DataFrame) -> SourceMix:
    """Weight sources 1, 2, 3, 1, ... in code point order (nulls last), with at most three passes over each."""
    ranked = number_rows(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "rank", start=0
    )
    return SourceMix(
        ranked.select("source", (F.col("rank") % 3 + 1).alias("weight")), max_passes=3
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document. The per-kind counts and the digest cover only unobfuscated spans."""
    with_pii = find_pii(read_documents(spark, data_dir))
    with_pii = with_pii.withColumn("plain", F.filter("pii", lambda span: span.plain))

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("plain", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(
                spans_col,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    return with_pii.select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        F.sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("pii").alias("spans"),
        (F.size("pii") - F.size("plain")).cast("long").alias("n_disguised"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on weak labels from the same corpus."""
    docs = read_documents(spark, data_dir)
    return score_quality(docs, fit_quality_model(docs).scorer).select(
        "doc_id", "score", "kept"
    )


def benchmark_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of each benchmark item that occurs anywhere in the corpus, to detect contamination.

    The estimate is null for items so short that their sketch is empty.
    """
    items = add_sketch(spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    corpus = read_documents(spark, data_dir)
    return estimate_corpus_containment(
        items, merge_all_sketches(add_sketch(corpus)), doc_id="item_id"
    ).toDF("item_id", "containment")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels in the ``held_out`` fold (one of five) are excluded from training."""
    docs = read_documents(spark, data_dir)
    held_out = _assign_fold(5) == 0
    model = fit_toxicity(
        docs, spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The ``held_out`` fold (one of four) is excluded from training."""
    docs = read_documents(spark, data_dir)
    held_out = _assign_fold(4) == 2
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_shard_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token shards, then read them back and return each document's offset and checksum."""
    shard_dir = output_dir or new_temp_path(spark, "tokens")
    write_token_shards(
        read_documents(spark, data_dir),
        shard_dir,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        END_ID,
    )
    stored = read_token_shards(spark, shard_dir, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def labelled_document_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token shards, then fetch the documents in ``labels`` without decompressing any others."""
    shard_dir = output_dir or new_temp_path(spark, "tokens")
    write_token_shards(
        read_documents(spark, data_dir),
        shard_dir,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        END_ID,
    )
    fetched = fetch_documents(
        spark.read.parquet(f"{data_dir}/labels.parquet"), shard_dir, packed=True
    )
    return fetched.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = SIMHASH_DEDUP.groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return encode_pieces(
        read_documents(spark, data_dir), model_path, with_decoded=True
    ).select("doc_id", *piece_digests())


def piece_digests() -> list[Column]:
    """Return the token count and digest columns used to compare two encodings of a document."""
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix and a 10% trial mix."""
    docs = read_documents(spark, data_dir)
    return (
        build_cyclic_weight_mix(docs)
        .assign(docs, budgets=(1.0, 0.1))
        .select(
            "doc_id",
            "size",
            "source_size",
            F.col("targets")[0].alias("target"),
            (F.col("copies")[0] * F.col("size")).alias("taken"),
            (F.col("copies")[1] * F.col("size")).alias("taken_in_trial"),
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it and its source pass the quality rules."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = evaluate_quality_rules(read_documents(spark, data_dir))
    return results.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "rule_failed",
        "host_failure_rate",
        "host_rejected",
    )


def fill_in_middle_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split points, with digests of the transformed and restored text."""
    fim = FillInMiddle()
    restored = fim.restore(fim.transform(read_documents(spark, data_dir)))
    return restored.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        "output_sha256",
        "restored_sha256",
    )


def minhash_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its connected component of near duplicates."""
    return MINHASH_DEDUP.groups(read_documents(spark, data_dir))


def _assign_fold(n_folds: int) -> Column:
    """Assign each row to a fold by hashing ``doc_id``. A null id is hashed as an empty string, giving fold 0."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % n_folds
