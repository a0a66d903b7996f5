"""Test the classifiers on held-out data and against reference implementations."""

import math
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelab.llm import learning, queries
from tablelab.llm.contrast import ClassContrast
from tablelab.llm.ftrl import FtrlOptimizer, SparseScorer
from tablelab.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_language,
)
from tablelab.llm.learning import bounded_sample, sharded
from tablelab.llm.quality_classifier import LABELING_FUNCTIONS
from tablelab.llm.text import split_words
from tablelab.llm.toxicity import (
    BIAS_SLOT,
    DEFAULT_OPTIMIZER,
    fit_toxicity,
    score_toxicity,
    word_features,
)
from tablelab.llm.weak_labels import fit_accuracies, posterior
from tablelab.sources.outputs import OutputFolder
from tests.llm.corpus import (
    SYLLABLES,
    make_document,
    make_documents_df,
    prose,
    make_df_from_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, pairwise_auc, read_rows


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize("tables", ["odd_corpus", "empty_corpus"])
@pytest.mark.parametrize(
    "query",
    [queries.quality_scores, queries.toxicity_scores, queries.document_languages],
)
def test_scores_every_edge_case_row(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    rows = query(spark, data_dir).collect()
    assert_same_rows(
        [row[:1] for row in rows],
        [(row["doc_id"],) for row in read_rows(data_dir, "documents")],
    )
    assert all(0 <= row.score <= 1 for row in rows)
    # The first pair of IDs has null and empty text; the second pair has duplicate text.
    for id_pair in ((-1, -2), (3, 2**62)):
        assert len({row.score for row in rows if row.doc_id in id_pair}) == bool(rows)


def test_weak_supervision_detects_low_quality_documents(spark, medium_data):
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, medium_data).collect()
    }
    labels = read_rows(medium_data, "labels")
    kept_by_quality = {
        quality: [
            scores[row["doc_id"]].kept for row in labels if row["quality"] == quality
        ]
        for quality in (0, 1)
    }
    assert np.mean(kept_by_quality[1]) > 0.96 and np.mean(kept_by_quality[0]) < 0.05


def test_em_recovers_accuracies_of_overlapping_labeling_functions(spark):
    rng = np.random.default_rng(1)
    accuracies = [0.95, 0.85, 0.7, 0.6]
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(
        rng.random((20_000, 4)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 4)) < 0.7)
    votes_df = spark.createDataFrame(
        [(row,) for row in votes.tolist()], "votes array<int>"
    )
    assert fit_accuracies(votes_df, F.col("votes"), 4) == pytest.approx(
        accuracies, abs=0.02
    )
    posterior_df = spark.range(1).select(
        posterior(F.lit([1, -1, 0, 0]), accuracies),
        posterior(F.lit([0] * 4), accuracies),
    )
    assert posterior_df.first() == pytest.approx(
        (0.95 * 0.15 / (0.95 * 0.15 + 0.05 * 0.85), 0.5)
    )


def test_em_on_vote_patterns_matches_row_level_em(spark):
    rng = np.random.default_rng(2)
    votes = (
        rng.choice([-1, 1], (300, 1))
        * rng.choice([1, 0, -1], (300, 3), p=[0.6, 0.25, 0.15])
    ).tolist()
    accuracies = [0.8] * 3
    for _ in range(500):
        correct_counts, vote_counts = [8.0] * 3, [10] * 3
        for row in votes:
            voters = [labeler for labeler in range(3) if row[labeler]]
            likelihoods = {
                y: math.prod(
                    accuracies[n] if row[n] == y else 1 - accuracies[n] for n in voters
                )
                for y in (-1, 1)
            }
            for labeler in voters:
                correct_counts[labeler] += likelihoods[row[labeler]] / sum(
                    likelihoods.values()
                )
                vote_counts[labeler] += 1
        accuracies = [
            correct / total for correct, total in zip(correct_counts, vote_counts)
        ]
    votes_df = spark.createDataFrame([(row,) for row in votes], "votes array<int>")
    assert fit_accuracies(votes_df, F.col("votes"), 3) == pytest.approx(
        accuracies, abs=1e-7
    )


def test_each_labeling_function_votes_negative_at_its_threshold(spark):
    words = [first + second for first in "bcdfghjk" for second in "aeiouyxz"]

    def make_text(num_changed: int, transform) -> str:
        return " ".join([*map(transform, words[:num_changed]), *words[num_changed:20]])

    passing_and_failing = {
        "length": (" ".join(words[:n]) for n in (20, 19)),
        "symbols": (make_text(n, "#{}".format) for n in (2, 3)),
        "punctuation": (make_text(n, "{},".format) for n in (9, 10)),
        "capitals": (make_text(n, str.upper) for n in (6, 7)),
        "exclamations": (make_text(n, "{}!".format) for n in (2, 3)),
        "stutter": (make_text(n, lambda _: "so") for n in (5, 6)),
        "repeated_lines": ("a\nb\nc\na\na", "a\nb\na\na\na"),
        "vocabulary": (make_text(n, "{}9".format) for n in (11, 12)),
        "sentences": (" ".join(words[:n]) for n in (60, 61)),
    }
    clean_text = F.lit(make_text(3, "{}.".format))
    cases = [
        (LABELING_FUNCTIONS[name], F.lit(text))
        for name in LABELING_FUNCTIONS
        for text in passing_and_failing[name]
    ]
    cases += [
        (LABELING_FUNCTIONS[name], clean_text) for name in ("vocabulary", "sentences")
    ]
    votes_df = spark.range(1).select(
        F.array(*(labeler(text, split_words(text)) for labeler, text in cases))
    )
    assert votes_df.first()[0] == [0, -1] * len(LABELING_FUNCTIONS) + [1, 1]


def test_sharded_fit_matches_local_parameter_averaging(spark, monkeypatch):
    monkeypatch.setattr(learning, "EXAMPLES_PER_SHARD", 20)
    # The insult is synthetic test data.
    docs = make_df_from_texts(
        spark,
        [f"{prose(n, 12)} {'you soggy turnip' * (n % 3 == 0)}" for n in range(60)],
    )
    labeled_df = docs.selectExpr(
        "doc_id", "text", "doc_id % 3 = 0 AS toxic", "xxhash64(text, toxic) AS draw"
    )
    rows, counts, state = (
        labeled_df.orderBy("draw").collect(),
        np.zeros((2, BIAS_SLOT + 1)),
        np.zeros((2, BIAS_SLOT + 1)),
    )
    for row in rows:
        counts[int(row.toxic), word_features(row.text)[0]] += 1
    examples = [
        ClassContrast(counts).scale_counted(
            (*word_features(row.text), float(row.toxic))
        )
        for row in rows
    ]
    for _ in range(DEFAULT_OPTIMIZER.epochs):
        shard_states = [state.copy() for _ in range(3)]
        for row, example in zip(rows, examples):
            DEFAULT_OPTIMIZER.learn(shard_states[row.draw % 3], [example])
        state = sum(shard_states) / 3
    model = fit_toxicity(docs, labeled_df)
    expected = DEFAULT_OPTIMIZER.weights(*state) * ClassContrast(counts).scales()
    assert expected.any() and np.allclose(
        np.bincount(model.slots, model.weights, len(expected)), expected, atol=1e-4
    )


def test_scores_equal_threshold_without_labels(spark):
    docs = make_df_from_texts(spark, [None, prose(1)])
    model = fit_toxicity(
        docs, spark.createDataFrame([(0, None)], "doc_id long, toxic int")
    )
    assert_same_rows(
        score_toxicity(docs, model).select("score", "predicted"), [(0.5, 1)] * 2
    )


def test_detects_toxicity_in_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = {
        row.doc_id: row for row in queries.toxicity_scores(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (assign_fold(doc_id, 5) == 0) for doc_id, row in scores.items()
    )
    assert all(row.predicted == (row.score >= 0.5) for row in scores.values())
    labeled = [
        (row["toxic"], scores[row["doc_id"]]) for row in read_rows(data_dir, "labels")
    ]
    held_out = [(toxic, row) for toxic, row in labeled if row.held_out]
    assert (
        pairwise_auc(
            [toxic for toxic, _ in held_out], [row.score for _, row in held_out]
        )
        > 0.97
    )
    assert np.mean([toxic == row.predicted for toxic, row in held_out]) > 0.97
    assert np.mean([row.predicted for toxic, row in held_out if toxic]) > 0.85
    assert np.mean([row.predicted for toxic, row in held_out if not toxic]) < 0.01


def test_document_frequencies_are_exact_across_shards(spark, monkeypatch):
    monkeypatch.setattr(learning, "EXAMPLES_PER_SHARD", 7)
    examples = [(prose(n, 12), n % 3 == 0) for n in range(20)]
    expected = np.zeros((2, BIAS_SLOT + 1))
    for text, label in examples:
        expected[int(label), word_features(text)[0]] += 1
    with sharded(
        bounded_sample(spark.createDataFrame(examples, ["text", "label"]), 99),
        word_features,
    ) as shards:
        assert shards.count == 3 and np.array_equal(
            shards.texts_per_slot(BIAS_SLOT + 1), expected
        )


def test_feature_scaling_uses_leave_one_out_counts():
    # 49 texts per class. Columns: a feature unique to this text, a discriminative one, a common one and the bias.
    contrast = ClassContrast(np.float32([[0, 0, 30, 49], [1, 11, 30, 49]]))
    # Each class is half of the sample, so each text has a weight of 2, added to the smoothing count of 10.
    assert contrast.scales() == pytest.approx(
        [math.log(12 / 10), math.log(32 / 10), 0, 1]
    )
    slots, values, _ = contrast.scale_counted((np.arange(4), np.ones(4), 1.0))
    assert dict(zip(slots, values)) == pytest.approx({1: math.log(30 / 10), 3: 1})


@pytest.mark.parametrize("toxic", [0, 1])
def test_single_class_training_always_predicts_that_class(spark, toxic):
    docs = make_df_from_texts(spark, [None, *map(prose, range(30))])
    model = fit_toxicity(
        docs, spark.range(20).selectExpr("id AS doc_id", f"{toxic} AS toxic")
    )
    assert_same_rows(
        score_toxicity(docs, model).select("predicted").distinct(), [(toxic,)]
    )


def test_skip_grams_distinguish_word_order(spark, monkeypatch):
    monkeypatch.setattr(learning, "EXAMPLES_PER_SHARD", 100)
    # Synthetic insults: "you ... turnip" is toxic, but the same words in reverse order are not.
    phrases = ("turnip {} you", "you {} turnip")
    texts = [
        f"{prose(n, 10)} {phrases[n % 2].format(prose(-n, 1))} {prose(n + 999, 10)}"
        for n in range(400)
    ]
    docs = with_conflicting_columns(make_df_from_texts(spark, texts))
    labels = spark.range(300).selectExpr("id AS doc_id", "id % 2 AS toxic")
    model = fit_toxicity(docs, labels)
    model.save(folder := OutputFolder(spark))
    loaded_model = SparseScorer.load(folder, word_features)
    assert (
        score_toxicity(docs, loaded_model)
        .filter("doc_id >= 300 AND predicted != doc_id % 2")
        .count()
        <= 2
    )
    assert len(model.weights) < 200
    assert np.array_equal(
        fit_toxicity(docs.repartition(5), labels).weights, model.weights
    )


def test_detects_toxic_passage_anywhere_in_long_text(spark):
    # The insult is synthetic test data.
    insult = "you soggy turnip"
    clean_words = prose(-1, 20_000).split()
    train_df = make_df_from_texts(
        spark, [f"{prose(n, 150)} {insult * (n % 2)}" for n in range(300)]
    )
    model = fit_toxicity(
        train_df, spark.range(300).selectExpr("id AS doc_id", "id % 2 AS toxic")
    )
    toxic_texts = [
        " ".join([*clean_words[:pos], insult, *clean_words[pos:]])
        for pos in (0, 199, 9_999, 20_000)
    ]
    docs = make_df_from_texts(
        spark, [" ".join(clean_words), *toxic_texts, f"{insult} " * 7_000]
    )
    assert [
        row.predicted for row in score_toxicity(docs, model).orderBy("doc_id").collect()
    ] == [0, 1, 1, 1, 1, 1]


def test_toxicity_score_is_max_over_windows_and_full_text(spark):
    rng = np.random.default_rng(1)
    weights = rng.normal(0, 0.2, BIAS_SLOT + 1) * (rng.random(BIAS_SLOT + 1) < 0.3)
    weights[BIAS_SLOT] = -2

    def reference_score(words: list[str]) -> float:
        windows = [words]
        for stride in (100, 200, 400, 800):
            windows += [
                words[start : start + 2 * stride]
                for start in range(0, len(words) - stride, stride)
            ]
        features = (word_features(" ".join(window)) for window in windows)
        return max(
            learning.sigmoid(weights[slots] @ values) for slots, values in features
        )

    texts = [
        prose(n, n)
        for n in (0, 1, 3, 199, 200, 201, 300, 301, 400, 401, *range(450, 3200, 150))
    ]
    scored_df = score_toxicity(
        make_df_from_texts(spark, texts), SparseScorer.of(word_features, weights)
    ).orderBy("doc_id")
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [reference_score(text.split()) for text in texts], abs=1e-6
    )


def test_ftrl_matches_published_algorithm():
    rng = np.random.default_rng(1)
    ftrl = FtrlOptimizer(alpha=0.5, beta=1.0, l1=0.7, l2=0.3, epochs=1)
    examples = [
        (rng.choice(12, 4, replace=False), rng.random(4), float(n % 3 == 0))
        for n in range(200)
    ]
    z, n = [0.0] * 12, [0.0] * 12
    for slots, values, label in examples:
        w = {
            i: (abs(z[i]) > 0.7)
            * -(z[i] - math.copysign(0.7, z[i]))
            / ((1 + n[i] ** 0.5) / 0.5 + 0.3)
            for i in slots
        }
        error = (
            1 / (1 + math.exp(-sum(w[i] * x for i, x in zip(slots, values)))) - label
        )
        for i, x in zip(slots, values):
            z[i] += (
                error * x
                - ((n[i] + (error * x) ** 2) ** 0.5 - n[i] ** 0.5) / 0.5 * w[i]
            )
            n[i] += (error * x) ** 2
    state = np.zeros((2, 12))
    ftrl.learn(state, examples)
    assert np.allclose(state, [z, n])


def test_identifies_languages_of_held_out_documents(spark, medium_data):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_rows(medium_data, "documents")
    }
    rows = queries.document_languages(spark, medium_data).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 4) == 2) for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        > 0.99
    )


def test_separates_related_languages_and_marks_texts_without_letters_undetermined(
    spark,
):
    codes = list(SYLLABLES)
    docs = make_documents_df(
        spark,
        [
            make_document(
                n, prose(n, 20, codes[n % 5]), codes[n % 5].replace("es", "xx")
            )
            for n in range(400)
        ],
    )
    fit_language_model(docs.filter("doc_id < 300")).save(folder := OutputFolder(spark))
    model = LanguageModel.load(folder)
    assert model.hierarchy.families == [[0, 1, 3], [2], [4]] and model.hierarchy.duels[
        0
    ] == [(0, 1), (0, 3), (1, 3)]
    assert (
        identify_language(docs.filter("doc_id >= 300"), model)
        .filter("lang_pred != lang")
        .isEmpty()
    )
    no_letters_df = identify_language(
        with_conflicting_columns(make_df_from_texts(spark, [None, "", "12 ² _ 😀"])),
        model,
    )
    assert_same_rows(no_letters_df.select("lang_pred", "score"), [("und", 0.0)] * 3)


def test_bounded_sample_respects_limit_with_duplicates(spark, any_size):
    df = spark.range(3000).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS text", "if(id < 2990, 'many', 'few') AS lang"
    )
    assert_same_rows(
        bounded_sample(df, 50, per="lang").groupBy("lang").count(),
        [("many", 50), ("few", 8)],
    )
    expected = (
        df.distinct()
        .withColumn("draw", F.xxhash64("text", "lang"))
        .orderBy("draw")
        .limit(50)
    )
    assert_same_rows(bounded_sample(df, 50), expected)
