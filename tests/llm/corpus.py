"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es ing tion ly".split(),
    "de": "en er ch ein sch ung ver ge be keit ü ö ß au zu".split(),
    "nl": "en er ch een sch ing ver ge be heid ij oe aa ui te".split(),
    "fr": "é ou que le ai on ment tion eau oi è ç eux elle re".split(),
    "es": "ción es os as que do ar ra ñ ll mente ado ie ó ez".split(),
}

# Names that the operators use for output or temporary columns.
CONFLICTING_COLUMNS = (
    "size score kept fingerprint component_id root first draw label key salt host counts weight token_ids pii sketch "
    "_key _salt _wanted _counts _host _plan _identity _place _language _encoded _KEY_ a.b"
).split()


def prose(seed: int, n_words: int = 80, lang: str = "en") -> str:
    """Generate sentences of random pseudo-words."""
    rng, sentences = random.Random(seed), []
    for start in range(0, n_words, 10):
        length = min(10, n_words - start)
        words = (
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
            for _ in range(length)
        )
        sentences.append(" ".join(words).capitalize() + "." + rng.choice("   \n"))
    return "".join(sentences).rstrip()


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "123 456 !!!",
    "no break and separator \x00 \x1c \x85 ΑΣ İ ǅ é \u0301",
    "😀 𝐀𝐁 日本語のテキスト ▁marks▁▁ <s> <|endoftext|> it's",
    "  leading and   inner" + " " * 40 + "and trailing  ",
    "x" * 30_000,
    "again " * 60,
    "line\n\nline\nline\r\n \nother # $ | <b>",
    prose(1, 40_000),
    f"{prose(2)} Write to ann.lee@mail.example.org or call +1 (555) 010-0199. {prose(3)}",
)


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def make_edge_case_documents() -> list[dict]:
    """Build regular and edge-case documents, including nulls in every column, a duplicate id and duplicate rows."""
    languages = [*SYLLABLES, None]
    sources = ["web", "Wiki", "books", "é", None]
    texts = [prose(i, 30 + i, languages[i % 6] or "en") for i in range(90)]
    rows = [
        make_document(i, text, languages[i % 6], sources[i % 5])
        for i, text in enumerate(texts)
    ]
    rows += [make_document(-1 - i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        make_document(2**62, rows[3]["text"]),
        make_document(None, prose(500)),
        make_document(7, prose(501)),
    ]
    return [*rows, rows[0], rows[0], make_document(None, None, None, None)]


def make_documents_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), DOCUMENT_SCHEMA))


def make_df_from_texts(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return make_documents_df(
        spark, [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {
            name: F.create_map(F.lit("kept as"), F.lit("it is"))
            for name in CONFLICTING_COLUMNS
        }
    )


def write_corpus(data_dir: Path, rows: Sequence[dict]) -> str:
    """Write documents with conflicting columns to three files, plus their labels and a benchmark that overlaps some."""
    (data_dir / "documents.parquet").mkdir()
    for file_index in range(3):
        table = pa.Table.from_pylist(list(rows[file_index::3]), DOCUMENT_SCHEMA)
        for name in CONFLICTING_COLUMNS:
            table = table.append_column(
                name, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(
            table, data_dir / "documents.parquet" / f"part-{file_index}.parquet"
        )
    labels = [
        {"doc_id": row["doc_id"], "toxic": (0, 0, 1, None)[i % 4]}
        for i, row in enumerate(rows)
    ]
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    pq.write_table(pa.Table.from_pylist(labels, schema), data_dir / "labels.parquet")
    benchmark_texts = [
        None,
        "",
        prose(-1),
        *(
            f"{row['text']}"[:300] + prose(-2, i % 2 * 30)
            for i, row in enumerate(rows[::4])
        ),
    ]
    pq.write_table(
        pa.table({"item_id": range(len(benchmark_texts)), "text": benchmark_texts}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]
