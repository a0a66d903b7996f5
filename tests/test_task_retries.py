"""Test that operators relying on randomness or partition IDs are deterministic under task retries."""

import pytest
from pyspark import TaskContext

from tablelab.operators.cleaning import cap_outliers
from tablelab.operators.ordering import number_rows, top_k
from tablelab.operators.sampling import (
    sample_fraction,
    sample_per_group,
    sample_with_replacement,
)
from tablelab.session import MAX_ROWS_PER_TASK
from tests.support import assert_same_rows, settings

STEPS = {
    "number_rows": lambda df: number_rows(df, ["x", "id"], "place"),
    "top_k": lambda df: top_k(df, ["x", "id"], 20),
    "cap_outliers": lambda df: cap_outliers(df, "x", ["heavy"]),
    "sample_fraction": lambda df: sample_fraction(df, "id", 0.3, seed=1),
    "sample_per_group": lambda df: sample_per_group(df, ["heavy"], "id", 20, seed=1),
    "sample_with_replacement": lambda df: sample_with_replacement(df, "id", seed=1),
}


def fail_first_attempt(df):
    """Return the same rows, but fail each task's first attempt after it emits one Arrow batch."""

    def yield_with_injected_failure(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("A failure made up for the test.")

    return df.mapInArrow(yield_with_injected_failure, df.schema)


@pytest.mark.parametrize("name", STEPS)
def test_task_retries_do_not_change_results(spark, name):
    df = spark.range(900, numPartitions=2).selectExpr(
        "id", "id % 3 = 0 AS heavy", "round(tan(id), 2) AS x"
    )
    with settings(spark, {MAX_ROWS_PER_TASK: 200}):
        assert_same_rows(
            fail_first_attempt(STEPS[name](fail_first_attempt(df))),
            STEPS[name](df),
            tolerance=0,
        )
