"""Validate records before model scoring and quarantine those with missing, out-of-range or unseen values."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tablelab.ml.input_checks import REJECTION_REASONS, Ranges, validate_inputs
from tablelab.operators.relational import union_all
from tablelab.sources.outputs import OutputFolder
from tablelab.sources.tables import get_declared_schema, read_raw_table
from tablelab.workspace import run_concurrently

# Inclusive feature ranges supported by the three models.
ALLOWED_RANGES = {
    "monthly_charges": (10, 150),
    "tenure": (1, 72),
    "age": (20, 65),
    "years_at_company": (0, 30),
    "monthly_hours": (120, 220),
    "salary": (2000, 10000),
    "last_promotion": (0, 10),
    "satisfaction_score": (1, 5),
    "amount": (1, 500),
    "v1": (-5, 5),
    "v2": (-5, 5),
    "v3": (-5, 5),
}


@dataclass(frozen=True)
class ScoringTable:
    """A table whose rows need scoring when ``label`` is null. Feeds may contain duplicate rows."""

    key: str
    label: str
    is_feed: bool = False


SCORING_TABLES = {
    "subscribers": ScoringTable("subscriber_id", "churn"),
    "employees": ScoringTable("employee_id", "churn"),
    "card_payments": ScoringTable("payment_id", "is_fraud", is_feed=True),
}


def scoring_input_check_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ranges: Ranges = ALLOWED_RANGES,
) -> DataFrame:
    """Validate unlabelled subscribers, employees and payments against allowed ranges and known categories.

    For each table, accepted records are written unchanged and the rest are quarantined with their
    rejection reasons. Numeric columns not listed in ``ranges`` are not validated.
    """
    fields = (field for name in SCORING_TABLES for field in get_declared_schema(name))
    numeric_cols = {
        field.name for field in fields if isinstance(field.dataType, NumericType)
    }
    for column, (lower, upper) in ranges.items():
        if column not in numeric_cols or not lower <= upper:
            raise ValueError(
                f"The ranges must name numeric columns and rise, unlike {column}: {lower} to {upper}."
            )
    output = OutputFolder(spark, output_dir)
    results = run_concurrently(
        spark,
        *(
            partial(_validate_and_quarantine, output, data_dir, name, ranges)
            for name in SCORING_TABLES
        ),
    )
    return output.write(
        "input_checks", union_all(dict(zip(SCORING_TABLES, results)), "table_name")
    )


def _validate_and_quarantine(
    output: OutputFolder, data_dir: str, name: str, ranges: Ranges
) -> DataFrame:
    table = SCORING_TABLES[name]
    df = read_raw_table(output.spark, data_dir, name)
    unlabelled = df.filter(F.isnull(table.label))
    table_ranges = {
        column: bounds for column, bounds in ranges.items() if column in df.columns
    }
    training = df.filter(F.isnotnull(table.label))
    validated = validate_inputs(
        unlabelled.distinct() if table.is_feed else unlabelled, training, table_ranges
    )
    # Keep the source table name so the scoring jobs can read the accepted records as their input.
    builders = {
        f"accepted/{name}.parquet": lambda: validated.filter("accepted").select(
            df.columns
        ),
        f"set_aside/{name}.parquet": lambda: validated.filter("NOT accepted").select(
            *df.columns, *REJECTION_REASONS
        ),
    }
    accepted, quarantined = output.write_all(**builders).values()
    empty_reasons = (
        f"CAST(array() AS array<string>) AS {reason}" for reason in REJECTION_REASONS
    )
    accepted_results = accepted.selectExpr(
        f"{table.key} AS record_id", *empty_reasons, "true AS accepted"
    )
    return accepted_results.union(
        quarantined.selectExpr(table.key, *REJECTION_REASONS, "false")
    )
