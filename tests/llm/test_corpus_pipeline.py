import pytest
from pyspark import TaskContext

import corpus_pipeline
from tablelab.llm import workers
from tablelab.llm.queries import PIECE_MODEL, read_documents, resolve_tokenizer_path
from tablelab.llm.sentence_pieces import decode_pieces
from tablelab.workspace import stage
from tests.llm.corpus import make_document, prose, write_corpus
from tests.support import assert_same_rows


def test_each_stage_applies_its_transformation(spark, tmp_path):
    rows = [
        make_document(doc_id, prose(doc_id), source="ab"[doc_id % 2])
        for doc_id in range(40)
    ]
    # The email address is synthetic test data.
    rows[1] = make_document(1, f"{prose(1, 77)} ann [at] example.org", source="b")
    rows += [
        make_document(50, "too short"),
        make_document(51, "again " * 50),
        make_document(52, prose(3).upper()),
    ]
    data_dir = write_corpus(tmp_path, rows)
    results = [read_documents(spark, data_dir)]
    for _, step in corpus_pipeline.STAGES:
        results.append(stage(step(spark, results[-1], data_dir)))
    source_df, filtered_df, deduplicated_df, masked_df, mixed_df, encoded_df = results
    assert all(result.dtypes == source_df.dtypes for result in results[:-1])
    assert sorted(row.doc_id for row in filtered_df.collect()) == [*range(40), 52]
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(40))
    masked_text = f"{prose(1, 77)} [EMAIL]"
    assert_same_rows(
        masked_df.exceptAll(deduplicated_df).select("doc_id", "text", "n_chars"),
        [(1, masked_text, len(masked_text))],
    )
    assert_same_rows(mixed_df.groupBy("source").count(), [("a", 13), ("b", 27)])
    decoded_df = decode_pieces(encoded_df, resolve_tokenizer_path(PIECE_MODEL))
    assert_same_rows(
        decoded_df.select("doc_id", "decoded"), mixed_df.select("doc_id", "text")
    )


@pytest.mark.parametrize(("name", "step"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_unfiltered_edge_case_rows(
    spark, odd_corpus, name, step
):
    docs = read_documents(spark, odd_corpus)
    result = stage(step(spark, docs, odd_corpus))
    if name in ("pii", "sentencepiece"):
        assert_same_rows(
            result.select("doc_id", "lang", "source"),
            docs.select("doc_id", "lang", "source"),
        )
    if name != "sentencepiece":
        # One of the edge-case texts contains PII.
        assert result.dtypes == docs.dtypes and result.subtract(docs).count() == (
            name == "pii"
        )


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


def test_edge_case_output_is_unchanged_by_python_task_retries(
    spark, odd_corpus, monkeypatch
):
    expected = corpus_pipeline.run(spark, odd_corpus)
    original_per_value = workers.per_value

    def flaky_per_value(function, result_type, value):
        def fail_on_first_attempt(x):
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("A failure made for the test.")
            return function(x)

        return original_per_value(fail_on_first_attempt, result_type, value)

    monkeypatch.setattr(workers, "per_value", flaky_per_value)
    assert expected.count() > 0
    assert_same_rows(corpus_pipeline.run(spark, odd_corpus), expected)
