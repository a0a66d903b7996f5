"""Reject documents that fail a quality rule, and all documents from hosts with a high failure rate.

The observed failure rate is noisy for hosts with few documents. Rates are therefore shrunk towards a
beta prior estimated from all hosts (empirical Bayes) before they are compared with the threshold.
This module uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.functions.columns import ColumnOrName
from tablelab.llm.frames import lookup_join, unique_column_name, flatten_struct
from tablelab.llm.text import (
    WORD,
    count_matches,
    evaluate_once,
    split_words,
    text_or_empty,
    ngram_hashes,
)
from tablelab.workspace import checkpoint, stage

SYMBOL = "[#*$%&|<>]"
# Skip the optional scheme and user info, then capture a bracketed address or everything up to the port or path.
URL_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#\\]*@)?(\[[^\]/]*\]|[^/?#\\:\s]*)"

# Lower and upper bounds on the prior's effective sample size, in documents.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Per-document thresholds, and the smoothed failure rate above which a host is rejected."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 50
    max_host_failure_rate: float = 0.5

    def base_failed(self, counts: Column) -> Column:
        """Return whether a document is too short or has too many words in repeated n-grams."""
        too_repetitive = (
            100 * counts.n_repeat_words > self.max_repeat_percent * counts.n_words
        )
        return (counts.n_words < self.min_words) | too_repetitive

    def failed(self, counts: Column) -> Column:
        """Return whether a document fails the base rules or has too many symbols or duplicate lines."""
        too_many_symbols = (
            100 * counts.n_symbols > self.max_symbols_per_100_words * counts.n_words
        )
        too_many_dup_lines = (
            100 * counts.n_dup_lines > self.max_dup_line_percent * counts.n_lines
        )
        return self.base_failed(counts) | too_many_symbols | too_many_dup_lines


def evaluate_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    host: ColumnOrName = "source",
    text: ColumnOrName = "text",
    doc_id: ColumnOrName = "doc_id",
) -> DataFrame:
    """Return each row's ``doc_id`` and ``host``, the fields of ``text_counts``, and the rule results.

    The results are ``base_failed``, ``rule_failed``, ``host_failure_rate`` (smoothed), ``host_rejected`` and
    ``kept``. A host is rejected if its rate exceeds the threshold and is more than two posterior standard
    deviations above the corpus rate, so a uniformly low-quality corpus still keeps its passing documents.

    Null or empty text has no words and fails; long text is not truncated. A value exactly at a threshold
    passes. Only document-level rules apply when the host is null. Duplicate rows are each counted and
    returned. Ids may be null, other columns are ignored, and empty input returns no rows.
    """
    with_counts = docs.select(
        doc_id, host, text_counts(text, rules.repeat_window)
    ).toDF("doc_id", "host", "counts")
    return flatten_struct(
        _with_rule_results(with_counts, "counts", rules, "host", "doc_id"), "counts"
    )


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    host: ColumnOrName = "source",
    text: ColumnOrName = "text",
    doc_id: ColumnOrName = "doc_id",
) -> DataFrame:
    """Return the rows that ``evaluate_quality_rules`` keeps, preserving all input columns regardless of their names."""
    counts_col = unique_column_name(docs, "counts")
    with_counts = docs.withColumn(counts_col, text_counts(text, rules.repeat_window))
    return (
        _with_rule_results(with_counts, counts_col, rules, host, doc_id)
        .filter(F.col(counts_col).kept)
        .drop(counts_col)
    )


def url_host(url: ColumnOrName) -> Column:
    """Extract a URL's lowercase host without a leading ``www.`` or ``m.`` or a trailing dot; null if there is none.

    Uses a regex because crawled URLs often contain spaces or other characters that ``parse_url`` rejects.
    """
    host = F.regexp_replace(
        F.regexp_extract(F.lower(url), URL_HOST, 1), r"^(www|m)\.|\.$", ""
    )
    return F.nullif(host, F.lit(""))


def text_counts(text: ColumnOrName, repeat_window: int) -> Column:
    """Return a struct of the text statistics used by the quality rules.

    ``word_chars`` counts the code points in words, ``n_lines`` the non-blank lines and ``n_dup_lines``
    those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by n-grams of
    ``repeat_window`` words that occur more than once, including the first occurrence.
    """

    def build_counts(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_matches(text, SYMBOL),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": evaluate_once(
                ngram_hashes(words, repeat_window),
                lambda hashes: _count_words_in_repeated_ngrams(hashes, repeat_window),
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    return evaluate_once(
        split_words(text),
        lambda words: evaluate_once(
            non_blank_lines(text), lambda lines: build_counts(words, lines)
        ),
    )


def non_blank_lines(text: ColumnOrName) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(F.split(text_or_empty(text), "\n"), lambda line: line.rlike(WORD))


def _count_words_in_repeated_ngrams(hashes: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams, given the hash of the n-gram starting at each word."""

    def find_repeat_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry.run == F.get(sorted_entries, i - 1).run) | (
                entry.run == F.get(sorted_entries, i + 1).run
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        span_lengths = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(ngram_size)),
        )
        return F.aggregate(span_lengths, F.lit(0), lambda acc, x: acc + x)

    entries = F.transform(
        hashes,
        lambda ngram_hash, start: F.struct(
            ngram_hash.alias("run"), start.alias("start")
        ),
    )
    n_covered = evaluate_once(
        evaluate_once(F.sort_array(entries), find_repeat_starts), count_covered_words
    )
    return F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes), n_covered
    ).otherwise(0)


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the mean and strength of a beta prior on failure rates from ``n_docs`` and ``n_failed`` per host.

    Uses the method of moments for a beta-binomial with unequal sample sizes (Kleinman, 1973): the prior's
    variance is the between-host variance that sampling noise does not explain.
    """
    size = F.col("n_docs").cast("double")
    failed = F.col("n_failed").cast("double")
    moments = host_counts.agg(
        F.count("*"),
        F.sum(size),
        F.sum(failed),
        F.sum(size * size),
        F.sum(failed * failed / size),
    )
    n_hosts, n_docs, n_failed, sum_sq_sizes, weighted_sum_sq_rates = moments.first()
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    mean = n_failed / n_docs if n_hosts else 0.0
    if n_hosts < 2 or n_hosts == n_docs or mean in (0, 1):
        return mean, max_strength
    chi_square = (weighted_sum_sq_rates - n_docs * mean**2) / (mean * (1 - mean))
    correlation = (chi_square - (n_hosts - 1)) / (
        n_docs - sum_sq_sizes / n_docs - (n_hosts - 1)
    )
    return mean, (
        min(max(1 / correlation - 1, min_strength), max_strength)
        if correlation > 0
        else max_strength
    )


def evaluate_hosts(outcomes: DataFrame, max_failure_rate: float) -> DataFrame:
    """Return each non-null ``host`` with its smoothed ``rate`` of ``failed`` rows and a ``rejected`` flag."""
    count_aggs = F.count("*").alias("n_docs"), F.count_if("failed").alias("n_failed")
    host_counts = checkpoint(
        outcomes.dropna(subset="host").groupBy("host").agg(*count_aggs)
    )
    mean, strength = fit_beta_prior(host_counts)
    posterior_strength = F.col("n_docs") + strength
    rate = (F.col("n_failed") + mean * strength) / posterior_strength
    stddev = F.sqrt(rate * (1 - rate) / (posterior_strength + 1))
    rejected = (rate > max_failure_rate) & (rate - 2 * stddev > mean)
    return host_counts.select("host", rate.alias("rate"), rejected.alias("rejected"))


def _with_rule_results(
    df: DataFrame,
    counts_col: str,
    rules: QualityRules,
    host: ColumnOrName,
    doc_id: ColumnOrName,
) -> DataFrame:
    """Append the rule results to the struct in ``counts_col``."""
    # Materialize the counts for both passes, since computing them costs far more than storing them.
    df, counts, host_result_col = (
        stage(df),
        F.col(counts_col),
        unique_column_name(df, "host"),
    )
    outcomes = df.select(host, rules.failed(counts)).toDF("host", "failed")
    joined = lookup_join(
        df,
        evaluate_hosts(outcomes, rules.max_host_failure_rate),
        {"host": host},
        doc_id,
        host_result_col,
    )
    rejected = F.coalesce(F.col(host_result_col).rejected, F.lit(False))
    results = F.struct(
        f"{counts_col}.*",
        rules.base_failed(counts).alias("base_failed"),
        rules.failed(counts).alias("rule_failed"),
        F.col(host_result_col).rate.alias("host_failure_rate"),
        rejected.alias("host_rejected"),
        (~rules.failed(counts) & ~rejected).alias("kept"),
    )
    return joined.withColumn(counts_col, results).drop(host_result_col)
