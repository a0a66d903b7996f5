"""Test that records with out-of-range values or unknown categories are quarantined before scoring."""

from math import nan

import pytest

from tablelab import cli
from tablelab.ml.input_checks import REJECTION_REASONS, validate_inputs
from tablelab.plans.scoring_inputs import SCORING_TABLES, scoring_input_check_job
from tablelab.sources.outputs import OutputFolder
from tablelab.sources.tables import read_raw_table
from tests.support import assert_same_rows


def test_each_invalid_column_has_one_rejection_reason(spark):
    schema = "id int, age int, Rate double, colour string, other double"
    train_df = spark.createDataFrame(
        [(0, 999, 9.0, "red", None), (0, 0, 0.0, None, None)], schema
    )
    cases = {
        (1, 20, 1.0, "red", nan): ([], [], [], True),
        (2, 65, 0.0, "Red", None): ([], [], ["colour"], False),
        (3, 66, -0.1, "red ", 1.0): ([], ["Rate", "age"], ["colour"], False),
        (4, None, nan, None, 1.0): (["Rate", "age", "colour"], [], [], False),
    }
    validated_df = validate_inputs(
        spark.createDataFrame(list(cases), schema),
        train_df,
        {"age": (20, 65), "Rate": (0, 1)},
    )
    assert_same_rows(
        validated_df.select("id", *REJECTION_REASONS, "accepted"),
        [(row[0], *expected) for row, expected in cases.items()],
    )


def test_accepted_records_are_unchanged_and_overwritten_on_rerun(
    spark, small_data, tmp_path
):
    output = OutputFolder(spark, str(tmp_path))
    path_args = ["--input", small_data, "--output", str(tmp_path)]
    cli.main(["scoring_input_check_job", *path_args, "--ranges", '{"age": [0, 1]}'])
    assert output.read("accepted/employees.parquet").isEmpty()
    results_df = scoring_input_check_job(spark, small_data, str(tmp_path))
    for name, table in SCORING_TABLES.items():
        table_results_df = results_df.filter(
            f"table_name = '{name}'"
        ).withColumnRenamed("record_id", table.key)
        expected_df = (
            read_raw_table(spark, small_data, name)
            .distinct()
            .join(table_results_df.filter("accepted"), table.key, "semi")
        )
        accepted_df = read_raw_table(spark, output.path("accepted"), name)
        assert (
            0 < accepted_df.count() == expected_df.count()
            and accepted_df.exceptAll(expected_df).isEmpty()
        )
        quarantined_df = output.read(f"set_aside/{name}.parquet").select(
            table.key, *REJECTION_REASONS
        )
        assert_same_rows(
            quarantined_df,
            table_results_df.filter("NOT accepted").select(
                table.key, *REJECTION_REASONS
            ),
        )


@pytest.mark.parametrize(
    "ranges", [{"agee": (0, 1)}, {"gender": (0, 1)}, {"age": (2, 1)}]
)
def test_invalid_ranges_raise_before_reading_data(spark, ranges):
    with pytest.raises(ValueError, match="ranges"):
        scoring_input_check_job(spark, "nowhere", ranges=ranges)
