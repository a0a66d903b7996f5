"""Turn raw documents into token ids: ``python corpus_pipeline.py --input DIR --output DIR``.

Every stage takes the session, the output of the previous stage, and the data directory.
All but the last preserve their input columns, including any extra ones. Every stage accepts empty
input and nulls in any column, and long texts are never truncated. Duplicate rows are treated
identically, and only the near-duplicate stage deduplicates them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.pii import redact_pii
from tablelab.llm.quality_rules import filter_by_quality
from tablelab.llm.queries import (
    SIMHASH_DEDUP,
    PIECE_MODEL,
    piece_digests,
    read_documents,
    build_cyclic_weight_mix,
    resolve_tokenizer_path,
)
from tablelab.llm.sentence_pieces import encode_pieces
from tablelab.llm.stages import run_stages
from tablelab.session import build_session


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty texts) or come from low-quality sources."""
    return filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster: the document with the smallest id."""
    return SIMHASH_DEDUP.drop(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and adjust ``n_chars`` by the change in text length, so rows without PII are unchanged."""
    text_length = F.zeroifnull(F.length("text"))
    redacted_df = redact_pii(docs.withColumn("n_chars", F.col("n_chars") - text_length))
    return redacted_df.withColumn("n_chars", F.col("n_chars") + text_length)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words, preserving document ids."""
    return build_cyclic_weight_mix(docs).take(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with SentencePiece and add digests of the token ids and the decoded text."""
    encoded_df = encode_pieces(
        docs, resolve_tokenizer_path(PIECE_MODEL), with_decoded=True
    )
    return encoded_df.select("doc_id", *piece_digests(), "lang", "source", "token_ids")


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``. A rerun with the same ``work_dir`` skips completed stages."""
    return run_stages(STAGES, read_documents(spark, sf_dir), sf_dir, work_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mask, mix and tokenize a corpus."
    )
    parser.add_argument(
        "--input", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the token ids")
    parser.add_argument(
        "--work-dir",
        help="folder for the stages' tables, from which a failed run can resume",
    )
    args = parser.parse_args()
    run(build_session(), args.input, args.work_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
