import random
from collections import Counter

import numpy as np
import pytest

from tablelab.llm.quality_rules import (
    filter_by_quality,
    fit_beta_prior,
    evaluate_hosts,
    evaluate_quality_rules,
    url_host,
)
from tablelab.llm.quality_rules_sql import QUALITY_RULES_SQL
from tablelab.llm.queries import quality_verdicts
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    prose,
    make_df_from_texts,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import assert_matches_sql, assert_same_rows, read_rows

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def make_host_documents(host: str | None, n_passing: int, n_failing: int) -> list[dict]:
    return [
        make_document(n, prose(n) if n < n_passing else "too short", source=host)
        for n in range(n_passing + n_failing)
    ]


def test_counts_match_brute_force(spark, corpus):
    verdicts = quality_verdicts(spark, corpus)
    expected = [
        (row["doc_id"], *reference_counts(row["text"]))
        for row in read_rows(corpus, "documents")
    ]
    assert_same_rows(verdicts.select("doc_id", *COUNT_COLUMNS), expected)
    assert verdicts.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()
    assert_matches_sql(verdicts, corpus, QUALITY_RULES_SQL)


def test_smoothed_rates_and_host_rejections_match_sql(spark, tmp_path):
    rows = [
        row
        for i in range(30)
        for row in make_host_documents(f"site {i}", 2 + i % 7, i % 3)
    ]
    data_dir = write_corpus(
        tmp_path,
        [*rows, *make_host_documents("spam", 5, 25), *make_host_documents(None, 2, 20)],
    )
    verdicts = quality_verdicts(spark, data_dir)
    assert verdicts.filter("host_rejected").count() == 30
    assert_matches_sql(verdicts, data_dir, QUALITY_RULES_SQL)


def test_overlapping_repeated_ngrams_count_each_word_once(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(200)]
    actual = evaluate_quality_rules(make_df_from_texts(spark, texts)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_same_rows(
        actual, [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)]
    )


def test_rejects_only_hosts_with_enough_failures(spark, any_size):
    baseline_rows = [
        row for i in range(60) for row in make_host_documents(f"site {i}", 9, 1)
    ]
    rows = [
        *baseline_rows,
        *make_host_documents("spam", 5, 25),
        *make_host_documents("unlucky", 1, 2),
        *make_host_documents(None, 2, 20),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    filtered_df = filter_by_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    counts_by_host = dict(filtered_df.groupBy("source").count().collect())
    assert counts_by_host == {f"site {i}": 9 for i in range(60)} | {
        "unlucky": 1,
        None: 2,
    }


def test_uniformly_low_quality_corpus_keeps_passing_documents(spark):
    assert (
        filter_by_quality(
            make_documents_df(
                spark,
                make_host_documents("one", 3, 17) + make_host_documents("other", 4, 16),
            )
        ).count()
        == 7
    )


def test_symbols_and_duplicate_lines_fail_despite_passing_base_rules(spark):
    repetitive_text = "\n".join(
        f"Share this\nShare this\n{prose(i, 5)}" for i in range(20)
    )
    docs = make_df_from_texts(
        spark, [prose(1), prose(1).replace(" ", " | "), repetitive_text]
    )
    actual = evaluate_quality_rules(docs).select("doc_id", "base_failed", "kept")
    assert_same_rows(actual, [(0, False, True), (1, False, False), (2, False, False)])


def test_value_equal_to_threshold_passes(spark):
    body = " ".join(split_words(prose(1, 100)))
    texts = [
        body + "#" * 10,
        body + "#" * 11,
        body + "\nagain" * 3,
        body + "\nagain" * 4,
    ]
    actual = evaluate_quality_rules(make_df_from_texts(spark, texts)).select(
        "doc_id", "rule_failed"
    )
    assert_same_rows(actual, [(0, False), (1, True), (2, False), (3, True)])
    outcomes = spark.range(2000).selectExpr(
        "id % 20 AS host", "host = 0 OR id < 40 AS failed"
    )
    rate = evaluate_hosts(outcomes, 0.5).filter("host = 0").first().rate
    rejected_counts = [
        evaluate_hosts(outcomes, threshold).filter("rejected").count()
        for threshold in (rate, rate - 1e-9)
    ]
    assert rejected_counts == [0, 1]


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(1)
    n_docs = rng.integers(1, 60, 4000)
    n_failed = rng.binomial(n_docs, rng.beta(4, 16, len(n_docs)))
    hosts = spark.createDataFrame(
        zip(n_docs.tolist(), n_failed.tolist()), "n_docs long, n_failed long"
    )
    assert fit_beta_prior(hosts) == pytest.approx((0.2, 20), rel=0.1)


def test_url_host_extracts_normalized_host(spark):
    urls = spark.createDataFrame(
        [("https://WWW.Example.org:80/a?b",), ("not a url",), (None,)], "url string"
    )
    assert [row[0] for row in urls.select(url_host("url")).collect()] == [
        "example.org",
        None,
        None,
    ]


def test_url_host_handles_malformed_urls(spark):
    # The username and password are dummy test values.
    expected_hosts = {
        " HTTP://WWW.Shop.example.com./a b|c?q=100%": "shop.example.com",
        "https://ann:p@ss@my_blog.example.org:8080/x@y": "my_blog.example.org",
        "//bücher.example#top": "bücher.example",
        "http://[2001:db8::1]:80/": "[2001:db8::1]",
        "file:///etc/hosts": None,
        "/away?to=http://example.com": None,
    }
    urls = spark.createDataFrame([(url,) for url in expected_hosts], "url string")
    assert dict(urls.select("url", url_host("url")).collect()) == expected_hosts
