"""FracMinHash text sketches (Irber et al., 2022).

A sketch contains every shingle hash that falls in a fixed lowest fraction of the hash range. Its size
grows with the text, and sampling is consistent: a shingle is either kept for every text that contains it
or for none. Sketches can therefore be merged by set union, and containment estimates are as accurate for
a paragraph in a book as for texts of similar size. Only built-in Spark functions are used.

Shingles are byte-level rather than word-level. This yields enough shingles for a single sentence and
supports scripts that do not separate words with spaces.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.functions.columns import ColumnOrName, as_column
from tablelab.llm.frames import lookup_join
from tablelab.llm.text import evaluate_once, split_words, text_or_empty
from tablelab.operators.relational import fits_broadcast
from tablelab.workspace import checkpoint

SAMPLE_FRACTION = 1 / 16
SHINGLE_BYTES = 16

_MAX_HASH = 2**63 - 1


def add_sketch(
    docs: DataFrame,
    text: ColumnOrName = "text",
    output_col: str = "sketch",
    fraction: float = SAMPLE_FRACTION,
    shingle_bytes: int = SHINGLE_BYTES,
) -> DataFrame:
    """Add a column with each text's sketch, an array of distinct hashes in ascending order.

    Shingles are sliding windows over the UTF-8 bytes of the words joined by single spaces; text shorter
    than the window is a single shingle. Null or blank text has an empty sketch, very short text may have
    one too, and sketches of long texts are never truncated. Identical texts, including duplicate rows, have
    identical sketches. An existing ``output_col`` is overwritten, and empty input gives empty output.
    """
    return docs.withColumn(output_col, compute_sketch(text, fraction, shingle_bytes))


def compute_sketch(
    text: ColumnOrName,
    fraction: float = SAMPLE_FRACTION,
    shingle_bytes: int = SHINGLE_BYTES,
) -> Column:
    """Return the sketch of ``text`` as a column expression. See ``add_sketch``."""

    def sample_hashes(text_bytes: Column) -> Column:
        def hash_at(start: Column) -> Column:
            return F.xxhash64(F.substring(text_bytes, start, shingle_bytes)).bitwiseAND(
                _MAX_HASH
            )

        starts = F.sequence(
            F.lit(1), F.greatest(F.length(text_bytes) - shingle_bytes + 1, F.lit(1))
        )
        # Filtering the offsets first hashes sampled shingles twice, but avoids materializing every hash of a long text.
        sampled_hashes = F.transform(
            F.filter(starts, lambda start: _within(hash_at(start), fraction)), hash_at
        )
        return F.when(F.length(text_bytes) > 0, sampled_hashes).otherwise(F.array())

    return F.sort_array(
        F.array_distinct(
            evaluate_once(
                F.array_join(split_words(text), " ").cast("binary"), sample_hashes
            )
        )
    )


def downsample_sketch(sketch: ColumnOrName, fraction: float) -> Column:
    """Downsample a sketch to a smaller ``fraction``."""
    return F.filter(sketch, lambda hash_value: _within(hash_value, fraction))


def merge_sketches(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the union of two sketches."""
    return F.sort_array(F.array_union(left, right))


def containment(query: ColumnOrName, reference: ColumnOrName) -> Column:
    """Estimate the fraction of ``query`` shingles found in ``reference``; null if the ``query`` sketch is empty."""
    return F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))


def compute_fingerprint(
    text: ColumnOrName,
    fraction: float = SAMPLE_FRACTION,
    shingle_bytes: int = SHINGLE_BYTES,
) -> Column:
    """Return a struct of the full-text hash (``whole``) and ``sketch``, comparable even if the sketch is empty."""
    text_hash = F.xxhash64(text_or_empty(text)).alias("whole")
    return F.struct(
        text_hash, compute_sketch(text, fraction, shingle_bytes).alias("sketch")
    )


def fingerprint_containment(
    fingerprint: ColumnOrName, reference: ColumnOrName
) -> Column:
    """Estimate the ``containment`` of ``fingerprint`` in ``reference``.

    If the sketch of ``fingerprint`` is empty, fall back to exact matching: 1 if the texts are equal, otherwise 0.
    """
    query = as_column(fingerprint)
    reference = as_column(reference)
    return F.coalesce(
        containment(query["sketch"], reference["sketch"]),
        (query["whole"] == reference["whole"]).cast("double"),
    )


def fingerprint_to_hex(fingerprint: ColumnOrName) -> Column:
    """Encode a fingerprint in the ``sketch_to_hex`` format, with the full-text hash first."""
    return sketch_to_hex(
        F.array_prepend(
            as_column(fingerprint)["sketch"], as_column(fingerprint)["whole"]
        )
    )


def merge_all_sketches(
    sketches_df: DataFrame, sketch: ColumnOrName = "sketch"
) -> DataFrame:
    """Return the union of all sketches. Its size is unbounded, so it is a DataFrame with one row per ``hash``."""
    # With a plain explode, Spark infers a filter on the array that would compute each sketch two more times.
    return sketches_df.select(F.explode_outer(sketch).alias("hash")).dropna().distinct()


def estimate_corpus_containment(
    sketches_df: DataFrame,
    corpus_hashes: DataFrame,
    sketch: ColumnOrName = "sketch",
    doc_id: ColumnOrName = "doc_id",
) -> DataFrame:
    """Estimate the ``containment`` of each ``doc_id`` in a corpus, given as the output of ``merge_all_sketches``.

    Rows with the same ID, including null, are aggregated together. An ID with an empty sketch gets null.
    If the corpus is empty, all other IDs get 0.
    """
    doc_hashes = checkpoint(sketches_df.select(doc_id, sketch).toDF("doc_id", "sketch"))
    doc_hashes = doc_hashes.select("doc_id", F.explode_outer("sketch").alias("hash"))
    if fits_broadcast(query_hashes := doc_hashes.select("hash")):
        # Spark pushes this semi join below the corpus deduplication, so unmatched hashes are never shuffled.
        corpus_hashes = corpus_hashes.join(F.broadcast(query_hashes), "hash", "semi")
    joined_df = lookup_join(
        doc_hashes,
        checkpoint(corpus_hashes.withColumn("known", F.lit(True))),
        {"hash": "hash"},
        "doc_id",
        "entry",
    )
    return joined_df.groupBy("doc_id").agg(
        F.try_divide(F.count("entry"), F.count("hash")).alias("containment")
    )


def sketch_to_hex(sketch: ColumnOrName) -> Column:
    """Encode a sketch as a string with 16 lowercase hexadecimal digits per hash."""
    return F.lower(
        F.concat_ws(
            "",
            F.transform(sketch, lambda hash_value: F.lpad(F.hex(hash_value), 16, "0")),
        )
    )


def _within(hash_value: Column, fraction: float) -> Column:
    if not 0 < fraction <= 1:
        raise ValueError("The fraction must be above 0 and at most 1.")
    return hash_value <= int(fraction * 2**63) - 1
