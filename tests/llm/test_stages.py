import pytest
from pyspark.errors import SparkRuntimeException

from tablelab.llm.queries import read_documents
from tablelab.llm.stages import run_stages
from tests.support import assert_same_rows


def test_rerun_resumes_from_failed_stage_unless_input_changes(spark, tmp_path):
    data_dir, executed_stages = str(tmp_path), []

    def append_input(start: int, end: int) -> None:
        spark.range(start, end).write.parquet(
            f"{data_dir}/documents.parquet", mode="append"
        )

    def make_filter_stage(name: str, condition: str) -> tuple:
        return name, lambda _, docs, __: executed_stages.append(name) or docs.filter(
            condition
        )

    def run_pipeline(condition: str):
        stages = [
            make_filter_stage("even", "id % 2 = 0"),
            make_filter_stage("large", condition),
        ]
        return run_stages(
            stages, read_documents(spark, data_dir), data_dir, f"{data_dir}/work"
        )

    append_input(0, 6)
    with pytest.raises(SparkRuntimeException, match="made to fail"):
        run_pipeline("isnull(assert_true(id < 4, 'made to fail'))")
    for _ in range(2):
        assert_same_rows(run_pipeline("id > 1"), [(2,), (4,)])
        assert executed_stages == ["even", "large", "large"]
    append_input(6, 8)
    assert_same_rows(run_pipeline("id > 1"), [(2,), (4,), (6,)])
    assert executed_stages[3:] == ["even", "large"]


def test_resumes_from_stage_with_empty_output(spark, odd_corpus, tmp_path):
    docs = read_documents(spark, odd_corpus)
    stages = [("none", lambda _, df, __: df.limit(0)), ("all", lambda _, df, __: df)]
    for _ in range(2):
        result_df = run_stages(stages, docs, odd_corpus, str(tmp_path))
        assert result_df.dtypes == docs.dtypes and result_df.isEmpty()
    assert len(list(tmp_path.iterdir())) == 2
