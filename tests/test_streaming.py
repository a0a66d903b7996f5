"""Test that streams match the batch result regardless of batching, restarts, crashes and replays."""

import random
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablelab.plans.movies import movie_recommendation_job
from tablelab.session import MAX_ROWS_PER_TASK
from tablelab.sources.outputs import COMMIT_MARKER, MODEL, OutputFolder
from tablelab.sources.tables import SchemaMismatch, read_table
from tablelab.streaming import daily_sales, final_tables_sql, movies, scoring, totals
from tablelab.streaming.copies import drop_local_duplicates
from tablelab.streaming.sinks import (
    PROGRESS,
    BatchedTable,
    KeyedTable,
    Run,
    count_runs_to_keep,
)
from tests import odd_tables
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    settings,
)

# Maps each stream to its source table and the reference SQL for its final result.
STREAMS = {
    totals.monthly_sales_stream: ("shop_orders", final_tables_sql.MONTHLY_SALES),
    totals.ab_test_stream: ("ab_observations", final_tables_sql.AB_TEST_RESULTS),
    scoring.review_sentiment_stream: ("reviews", final_tables_sql.REVIEW_LABELS),
    movies.ratings_upsert_stream: ("movie_ratings", final_tables_sql.RATINGS),
    movies.movie_recommendation_stream: (
        "liked_movies",
        final_tables_sql.RECOMMENDATIONS,
    ),
    daily_sales.daily_sales_merge: ("daily_sales", final_tables_sql.DAILY_SERIES),
}


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    """Limit shuffle partitions, since each has a state store that every micro-batch must open and commit."""
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture(autouse=True)
def no_success_markers(spark):
    """Disable Hadoop's _SUCCESS markers. Some clusters turn them off, so nothing may depend on them."""
    with settings(spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}):
        yield


def make_input_batches(table: str) -> list[list[dict]]:
    """Shuffle the rows of an edge-case table and split them into three batches."""
    rows = getattr(odd_tables, table)()
    random.Random(1).shuffle(rows)
    return [rows[offset::3] for offset in range(3)]


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    (commits_dir,) = (output_dir / PROGRESS).glob("*/commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("tables", ["small_data", "empty_data"])
@pytest.mark.parametrize("stream", STREAMS)
def test_final_table_matches_reference_sql(spark, request, stream, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(stream(spark, data_dir), data_dir, STREAMS[stream][1])


@pytest.mark.parametrize("stream", STREAMS)
def test_crashed_stream_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, stream
):
    (table, sql), in_dir, out_dir = STREAMS[stream], tmp_path / "in", tmp_path / "out"
    for static_table in {"sentiment_lexicon", "movies", "movie_ratings"} - {table}:
        add_file(in_dir, static_table, getattr(odd_tables, static_table)())
    *initial_batches, last_batch = make_input_batches(table)
    for rows in initial_batches:
        add_file(in_dir, table, rows)
    assert_matches_sql(
        stream(spark, str(in_dir), str(out_dir), files_per_batch=1), str(in_dir), sql
    )
    delete_last_commit(out_dir)
    add_file(in_dir, table, last_batch)
    assert_matches_sql(
        stream(spark, str(in_dir), str(out_dir), files_per_batch=1), str(in_dir), sql
    )


@pytest.mark.parametrize(
    ("stream", "table"),
    [
        (scoring.fraud_scoring_stream, "card_payments"),
        (scoring.customer_churn_scoring_stream, "subscribers"),
    ],
)
def test_resumed_scoring_stream_reuses_saved_model(spark, tmp_path, stream, table):
    in_dir = tmp_path / "in"
    output = OutputFolder(spark, str(tmp_path / "out"))
    first_batch, *later_batches = make_input_batches(table)
    stream(spark, add_file(in_dir, table, first_batch), output.location)
    model = output.read_json(MODEL)
    delete_last_commit(Path(output.location))
    resumed_df = stream(
        spark,
        add_file(in_dir, table, later_batches[0] + later_batches[1]),
        output.location,
    )
    assert output.read_json(MODEL) == model
    assert_same_rows(resumed_df, stream(spark, str(in_dir), model_dir=output.location))


def test_recommendation_stream_uses_batch_job_similarities(spark, odd_data, tmp_path):
    expected_df = movie_recommendation_job(spark, odd_data, str(tmp_path)).drop("title")
    assert_same_rows(
        movies.movie_recommendation_stream(spark, odd_data, model_dir=str(tmp_path)),
        expected_df,
    )


def test_reviews_without_text_are_quarantined_once(spark, odd_data, tmp_path):
    scoring.review_sentiment_stream(spark, odd_data, str(tmp_path), files_per_batch=1)
    blank_ids = {
        (review["review_id"],)
        for review in odd_tables.reviews()
        if not review["review_text"]
    }
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "set_aside")).select("review_id"),
        list(blank_ids),
    )


def test_hot_key_is_deduplicated_within_each_partition(spark):
    skewed_df = spark.range(300_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, -1, id) AS id"
    )
    counts_df = drop_local_duplicates(skewed_df, "id").selectExpr(
        "count_if(id = -1)", "count(DISTINCT id)"
    )
    assert_same_rows(counts_df, [(3, 200_001)])


def test_upsert_writes_only_changed_days(spark):
    series = daily_sales.get_series_table(OutputFolder(spark))

    def upsert_and_get_written_days(batch_id: int, reports: list[tuple]) -> list[int]:
        rows = [
            (report, store, date(2024, 1, 1) + timedelta(day - 1), sales)
            for report, store, day, sales in reports
        ]
        batch_df = spark.createDataFrame(
            rows, "report_id bigint, store_id bigint, sales_date date, sales double"
        )
        daily_sales.upsert_reports(series, batch_df, batch_id)
        return sorted(
            row.sales_date.day for row in series.batches.read([batch_id]).collect()
        )

    history = [
        (100 * store + day, store, day, 0.1 * day)
        for store in (1, 2)
        for day in range(1, 21)
    ]
    assert len(upsert_and_get_written_days(0, history)) == 40
    assert upsert_and_get_written_days(1, history) == []
    assert upsert_and_get_written_days(2, [(1, 1, 10, 99.0)]) == []
    assert upsert_and_get_written_days(3, [(999, 1, 10, 99.0)]) == list(range(10, 17))


def make_store_reports(spark, days_expr: str, report: int = 0):
    """Build one report per day for each of 20 stores. `days_expr` is a SQL array of day offsets."""
    store_days_df = spark.range(20).selectExpr(
        "id AS store_id", f"explode({days_expr}) AS day"
    )
    exprs = (
        "date_add(DATE '2023-01-01', day) AS sales_date",
        f"sin(store_id + day + {report}) AS sales",
    )
    return store_days_df.selectExpr(
        f"{report}00000L + 1000 * store_id + day AS report_id", "store_id", *exprs
    )


def test_rows_read_for_new_day_do_not_grow_with_history(spark, monkeypatch):
    read_counts = []
    original_read_paths = BatchedTable.read_paths

    def spy_read_paths(table, paths):
        read_counts.append((stored_df := original_read_paths(table, paths)).count())
        return stored_df

    def upsert_and_count_rows_read(series, reports_df, batch_id: int) -> int:
        read_counts.clear()
        daily_sales.upsert_reports(series, reports_df, batch_id)
        return sum(read_counts)

    monkeypatch.setattr(BatchedTable, "read_paths", spy_read_paths)
    for num_days in (70, 700):
        series = daily_sales.get_series_table(OutputFolder(spark))
        assert (
            upsert_and_count_rows_read(
                series, make_store_reports(spark, f"sequence(0, {num_days - 1})"), 0
            )
            == 0
        )
        assert (
            upsert_and_count_rows_read(
                series, make_store_reports(spark, f"array({num_days})"), 1
            )
            == 20
        )
        assert series.batches.read([1]).where("moving_avg IS NOT NULL").count() == 20
        assert (
            upsert_and_count_rows_read(
                series, make_store_reports(spark, "array(40)", report=1), 2
            )
            < 20 * 100
        )


def count_shuffle_bytes(node) -> int:
    """Return the total uncompressed shuffle size of a plan that was executed with AQE disabled."""
    size = (
        node.metrics().apply("dataSize").value() if node.nodeName() == "Exchange" else 0
    )
    return size + sum(
        count_shuffle_bytes(node.children().apply(i))
        for i in range(node.children().size())
    )


def test_store_summary_shuffles_only_recent_days(spark, monkeypatch):
    upserts = {}
    monkeypatch.setattr(
        KeyedTable,
        "upsert",
        lambda table, df, _: upserts.update({table.batches.name: df}),
    )
    base_df = make_store_reports(spark, "sequence(0, 699)").where(
        "store_id != 1 OR sales_date < DATE '2023-01-03'"
    )
    df = base_df.withColumns(
        {
            "store_id": F.expr("nullif(store_id, 0)"),
            "sales": F.expr("if(sales > 0, 1D, NULL)"),
        }
    )
    daily_sales.upsert_reports(
        daily_sales.get_series_table(OutputFolder(spark)), df.union(df), 0
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        summaries = upserts["store_summaries"].collect()
    for store_id, recent_days, days_by_month in summaries:
        num_days = 2 if store_id == 1 else 700
        assert [
            (day.sales_date - date(2023, 1, 1)).days for day in recent_days
        ] == list(range(num_days))[:-7:-1]
        assert sum(days_by_month.values()) == num_days
    assert len(summaries) == 20
    assert (
        0
        < count_shuffle_bytes(
            upserts["store_summaries"]._jdf.queryExecution().executedPlan()
        )
        < 20 * 700 * 10
    )


def test_late_data_and_corrections_match_reference_sql_across_long_gaps(
    spark, tmp_path
):
    batches = [
        "sequence(0, 690, 30)",
        "array(700, 701)",
        "array(15, 330, 699)",
        "array(-200, 701, 900)",
        "array(331)",
    ]
    series = daily_sales.get_series_table(OutputFolder(spark))
    for batch_id, days_expr in enumerate(batches):
        df = make_store_reports(spark, days_expr, report=batch_id).where(
            "store_id < 3 AND hash(report_id) % 5 != 0"
        )
        df.write.parquet(str(tmp_path / "daily_sales.parquet"), mode="append")
        daily_sales.upsert_reports(series, df, batch_id)
    assert_matches_sql(
        series.read().drop("month"), str(tmp_path), final_tables_sql.DAILY_SERIES
    )


def test_single_store_batch_reads_only_its_bucket(spark, tmp_path):
    series = daily_sales.get_series_table(OutputFolder(spark, str(tmp_path)))
    columns = (
        "id AS report_id",
        "id AS store_id",
        "DATE '2024-01-01' AS sales_date",
        "1D AS sales",
    )
    reports_df = spark.range(40).selectExpr(*columns)
    daily_sales.upsert_reports(series, reports_df, 0)
    bucket = Path(
        series.batches.read()
        .where("store_id = 7")
        .selectExpr("input_file_name()")
        .first()[0]
    ).parent.name
    other_files = [
        file for file in tmp_path.rglob("*.parquet") if file.parent.name != bucket
    ]
    for file in other_files:
        # Corrupt the other buckets' files so that any attempt to read them fails.
        file.write_bytes(b"not Parquet")
    daily_sales.upsert_reports(series, reports_df.where("store_id = 7"), 1)
    assert (
        len(other_files) > 10
        and not list(tmp_path.rglob("_SUCCESS"))
        and series.batches.read([1]).isEmpty()
    )


@pytest.mark.parametrize("stream", STREAMS)
def test_stream_rejects_table_with_missing_column(spark, odd_data, tmp_path, stream):
    table = STREAMS[stream][0]
    for static_table in {"sentiment_lexicon", "movies", "movie_ratings"} - {table}:
        add_file(tmp_path, static_table, [])
    source_df = read_table(spark, odd_data, table)
    source_df.drop(source_df.columns[-1]).write.parquet(
        str(tmp_path / f"{table}.parquet")
    )
    with pytest.raises(SchemaMismatch, match=source_df.columns[-1]):
        stream(spark, str(tmp_path))


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "shop_orders.parquet").mkdir()
    assert totals.monthly_sales_stream(spark, str(tmp_path)).isEmpty()


def test_read_scans_only_last_compaction_and_later_batches(spark):
    output = OutputFolder(spark)
    table = KeyedTable(BatchedTable(output, "table", "id bigint, written int"), ["id"])
    assert table.read().count() == 0
    for batch_id in range(6):
        table.upsert(
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id", f"{batch_id} AS written"
            ),
            batch_id,
        )
    assert_same_rows(
        table.read(), [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 5)]
    )
    assert_same_rows(table.read(before=2), [(0, 0), (1, 1), (2, 1)])
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "batch=4",
        "batch=5",
    }
    assert [Path(folder).name for folder in table.superseded()] == [
        f"batch={batch_id}" for batch_id in range(4)
    ]


def test_full_compaction_skips_small_batches_and_rewrites_only_hot_bucket(spark):
    batches = BatchedTable(
        OutputFolder(spark),
        "table",
        "id bigint, written int",
        bucket_by="id",
        buckets=4,
    )
    table, expected = KeyedTable(batches, ["id"]), {}

    def upsert(ids_df, batch_id: int) -> None:
        expected.update((row.id, batch_id) for row in ids_df.collect())
        table.upsert(ids_df.selectExpr("id", f"{batch_id} AS written"), batch_id)

    upsert(spark.range(8000), 0)
    for batch_id in range(1, 65):
        upsert(spark.range(5 * batch_id, 5 * batch_id + 8, numPartitions=1), batch_id)
    assert batches.read(range(1, 65)).count() < 64 * 8 * 6
    assert all(
        runs[0].batch == 0 and len(runs) <= 8 for runs in batches.runs(64).values()
    )

    upsert(spark.range(8000).where("pmod(hash(id), 4) = 2"), 65)
    for _ in ("once", "replayed"):
        upsert(spark.range(1), 66)
    assert {
        partition for partition, runs in batches.runs(66).items() if runs[0].batch > 0
    } == {"bucket=2"}
    assert_same_rows(table.read(), list(expected.items()))


def test_compaction_and_lookup_shuffle_stored_rows_once(spark, monkeypatch):
    batches = BatchedTable(
        OutputFolder(spark),
        "table",
        "id bigint, day int, month int, note int",
        "id",
        2,
        "month",
    )
    table = KeyedTable(batches, ["id", "day"])
    plans = []
    original_write = OutputFolder.write

    def spy_write(output, name, df, *args, **options):
        plans.append(physical_plan(df))
        return original_write(output, name, df, *args, **options)

    def upsert(batch_id: int, *rows: tuple) -> None:
        table.upsert(spark.createDataFrame(rows, batches.schema), batch_id)

    monkeypatch.setattr(OutputFolder, "write", spy_write)
    upsert(0, (1, 1, 1, 0), (1, 40, 2, 0), (None, 1, 1, 0), (2, None, 1, 0))
    upsert(1, (1, 1, 1, None), (1, 40, 2, 1), (None, 1, 1, 1), (2, None, 1, 1))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        matched_df = table.read(
            matching=spark.createDataFrame(
                [(1, 1), (1, 1), (None, 1)], "id bigint, month int"
            )
        )
        assert physical_plan(matched_df).count("Exchange") == 2
        assert_same_rows(matched_df, [(1, 1, 1, None)])
    upsert(2, (1, 40, 2, 2), (3, 1, 1, 2))
    upsert(3)
    assert "Scan parquet" in plans[2] and plans[2].count("Exchange") == 1
    assert_same_rows(
        table.read(),
        [
            (1, 1, 1, None),
            (1, 40, 2, 2),
            (None, 1, 1, 1),
            (2, None, 1, 1),
            (3, 1, 1, 2),
        ],
    )


def test_large_partition_is_compacted_by_multiple_tasks(spark):
    batches = BatchedTable(
        OutputFolder(spark), "table", "user bigint, id bigint", bucket_by="user"
    )
    df = spark.range(40_000).selectExpr("if(id % 3 = 0, 0, id) AS user", "id")
    with settings(spark, {MAX_ROWS_PER_TASK: 2000}):
        sizes = (
            batches.by_part(df, ["user", "id"], 20_000)
            .select(F.spark_partition_id())
            .toPandas()
            .value_counts()
        )
    assert sizes.sum() == 40_000 and sizes.max() < 3000


def test_compaction_of_evenly_growing_partitions_is_infrequent_and_staggered():
    runs_by_partition = {f"bucket={bucket}": [Run(0, 10_000)] for bucket in range(8)}
    rows_written = []
    for batch_id in range(1, 5000):
        for partition, runs in runs_by_partition.items():
            num_kept = count_runs_to_keep(partition, runs)
            runs[num_kept:] = [
                Run(batch_id, 10 + sum(run.rows for run in runs[num_kept:]))
            ]
        rows_written.append(sum(runs[-1].rows for runs in runs_by_partition.values()))
        assert (
            sum(len(runs) == 1 for runs in runs_by_partition.values()) <= 2
            and max(map(len, runs_by_partition.values())) <= 12
        )
    assert sum(rows_written) < 12 * 8 * 10 * 5000


def test_stream_with_lost_checkpoint_cannot_overwrite_table(spark):
    table = BatchedTable(OutputFolder(spark), "table", "id bigint")
    for batch_id in (0, 1, 1):
        table.append(spark.range(1), batch_id)
    with pytest.raises(RuntimeError, match="ahead of its stream"):
        table.append(spark.range(1), 0)


def test_uncommitted_batch_is_not_read(spark, tmp_path):
    table = BatchedTable(OutputFolder(spark, str(tmp_path)), "table", "id bigint")
    for batch_id in range(2):
        table.append(spark.range(1), batch_id)
    (tmp_path / "table" / "batch=1" / COMMIT_MARKER).unlink()
    assert_same_rows(table.read(), [(0, 0)])
