"""Test table reads, CSV I/O, output folders and the shared workspace."""

import random
from datetime import date
from math import nan
from pathlib import Path
from types import SimpleNamespace

import pytest

from tablelab.sources.csv_files import read_csv, write_csv
from tablelab.sources.outputs import OutputFolder
from tablelab.sources.tables import SchemaMismatch, read_table
from tablelab.workspace import (
    CHECKPOINT_DIR,
    checkpoint,
    run_concurrently,
    get_shared_dir,
    stage,
)
from tests.odd_tables import DST_GAP_TIME
from tests.support import add_file, assert_same_rows


def test_nan_is_read_as_null(spark, tmp_path):
    day = date(2024, 1, 1)
    data_dir = add_file(
        tmp_path,
        "daily_sales",
        [{"report_id": 1, "store_id": 2, "sales_date": day, "sales": nan}],
    )
    assert_same_rows(read_table(spark, data_dir, "daily_sales"), [(1, 2, day, None)])


def test_missing_column_raises_schema_mismatch(spark, tmp_path):
    spark.sql("SELECT 1L AS movie_id").write.parquet(str(tmp_path / "movies.parquet"))
    with pytest.raises(SchemaMismatch, match="lacks the columns title"):
        read_table(spark, str(tmp_path), "movies")


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    # Generate random text from characters and tokens that CSV parsers often mishandle.
    tokens = [
        *"a,\"\\'#; \t\n\ré",
        "\r\n",
        '""',
        "\u00a0",
        "\ufeff",
        "\U0001f642",
        "nan",
        "null",
        "\\N",
        "\0",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(4000)] + [
        None,
        "x" * 200_000,
    ]
    rows = [(text, i, i / 7, DST_GAP_TIME, text) for i, text in enumerate(texts)]
    df = spark.createDataFrame(
        rows, "first string, id bigint, ratio double, at timestamp_ntz, last string"
    )
    write_csv(df, str(tmp_path / "out"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "out"), df.schema), rows, tolerance=0
    )


def test_csv_header_is_written_to_every_file_and_validated_on_read(spark, tmp_path):
    write_csv(spark.range(4, numPartitions=2), str(tmp_path / "out"))
    assert [
        file.read_text().splitlines()[0] for file in (tmp_path / "out").glob("*.csv")
    ] == ["id", "id"]
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path / "out"), "other bigint").collect()


def test_overwrite_replaces_only_the_named_output(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    output = OutputFolder(spark, str(tmp_path))
    output.write_all(first=lambda: spark.range(3), second=lambda: spark.range(2))
    output.write("first", spark.range(1))
    assert (output.read("first").count(), output.read("second").count()) == (1, 2)
    assert sorted(output.completed("*")) == ["first", "second"]
    assert output.completed("third") == []
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_json_round_trip_is_lossless(spark):
    document = {"value": 0.1 + 0.2, "text": "é\n`", "nothing": None}
    output = OutputFolder(spark)
    output.write_json("document", document)
    assert output.read_json("document") == document


def make_cluster_session_stub(checkpoint_dir: str | None) -> SimpleNamespace:
    """Return a stub SparkSession that reports a YARN master."""
    dirs = [None]
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf={CHECKPOINT_DIR: checkpoint_dir})


def test_cluster_requires_checkpoint_dir_config():
    assert (
        get_shared_dir(make_cluster_session_stub("hdfs:///shared")) == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_dir(make_cluster_session_stub(None))


def test_config_overrides_existing_checkpoint_dir():
    session = make_cluster_session_stub("hdfs:///shared")
    session.sparkContext.setCheckpointDir("hdfs:///elsewhere")
    assert get_shared_dir(session) == "hdfs:///shared"


@pytest.mark.parametrize("keep", [checkpoint, stage])
def test_materialized_rows_are_written_to_shared_dir(spark, keep):
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    existing_paths = set(shared_dir.iterdir())
    materialized_df = keep(spark.range(5))
    assert len(set(shared_dir.iterdir()) - existing_paths) == 1
    assert materialized_df.count() == 5


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(1).count) == [2, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
