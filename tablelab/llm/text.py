"""Column expressions for word-level text processing."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelab.functions.columns import ColumnOrName

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def split_words(text: ColumnOrName) -> Column:
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD), 0)


def count_matches(text: ColumnOrName, pattern: str) -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(pattern)).cast("long")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row no matter how often ``func`` references it.

    Spark would otherwise re-evaluate it for every element in a higher-order array function.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def ngram_hashes(words: Column, n: int) -> Column:
    """Return a 64-bit hash of each word n-gram, in text order.

    Hashes of shorter n-grams are combined pairwise, so the cost is logarithmic in ``n``.
    """
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    ngram_size = 1
    while ngram_size < n:
        shift = min(ngram_size, n - ngram_size)
        hashes = evaluate_once(hashes, partial(_combine_shifted_hashes, shift=shift))
        ngram_size = ngram_size + shift
    return hashes


def _combine_shifted_hashes(hashes: Column, shift: int) -> Column:
    count = F.greatest(F.size(hashes) - shift, F.lit(0))
    return F.zip_with(
        F.slice(hashes, 1, count),
        F.slice(hashes, shift + 1, count),
        lambda a, b: F.xxhash64(a, b),
    )
