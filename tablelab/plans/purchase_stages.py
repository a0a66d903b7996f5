"""Profile data types, null counts and value distributions at each stage of the purchase cleaning pipeline."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tablelab.operators.cells import UnpivotedCells
from tablelab.operators.distributions import histogram
from tablelab.operators.profile import table_info
from tablelab.operators.repairs import fit_repairs
from tablelab.plans.purchases import (
    HISTOGRAM_BINS,
    NUMERIC_COLUMNS,
    MISSING_EMAIL,
    REPAIR_STEPS,
    PurchaseCleaning,
    parse_purchases,
    standardize_labels,
)
from tablelab.sources.outputs import OutputFolder
from tablelab.sources.tables import read_table
from tablelab.workspace import stage

logger = logging.getLogger(__name__)

PLOTTED_STAGES = ("filled", "corrected")

_STAGE_COLUMN_KEYS = ["stage", "column_name"]


def cleaning_stages(raw_df: DataFrame) -> dict[str, DataFrame]:
    """Return the DataFrame after each cleaning stage, keyed by stage name. The raw rows are parsed only once."""
    parsed_df = stage(parse_purchases(raw_df))
    fitted = fit_repairs(parsed_df, REPAIR_STEPS)
    standardized_df = standardize_labels(parsed_df)
    # The first repair step for age also replaces outliers, so its null imputation is redone separately.
    imputations = {name: fitted.after(name, steps=1) for name in NUMERIC_COLUMNS}
    imputations["age"] = F.coalesce("age", fitted.statistic("age", 0, "median"))
    filled_df = (
        standardized_df.select(raw_df.columns)
        .withColumns(imputations)
        .fillna(MISSING_EMAIL, "email")
    )
    return {
        "raw": raw_df,
        "parsed": parsed_df.select(raw_df.columns),
        "standardized": standardized_df.select(raw_df.columns),
        "filled": filled_df,
        "corrected": filled_df.withColumn(
            "items_purchased", fitted.after("items_purchased")
        ),
        "cleaned": PurchaseCleaning(standardized_df, fitted).cleaned(),
    }


def _histograms(stages: dict[str, DataFrame]) -> DataFrame:
    """Return the min, max and bin counts (in ascending bin order) of each double column with non-null values."""
    cells = UnpivotedCells.of_tables(stages, DoubleType, "double")
    ranges = cells.rows.groupBy("slot").agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value")
    )
    bins = histogram(cells.rows, "value", HISTOGRAM_BINS, ["slot"])
    counts = bins.groupBy("slot").agg(
        F.sort_array(F.collect_list(F.struct("bin", "n"))).n.alias("bin_counts")
    )
    return cells.name(ranges.join(counts, "slot")).withColumnRenamed(
        "table_name", "stage"
    )


def purchase_cleaning_stages_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report data types and null counts per cleaning stage, with histograms for 'filled' and 'corrected'."""
    stages = cleaning_stages(read_table(spark, data_dir, "purchases"))
    select_exprs = (
        "table_name AS stage",
        "column_name",
        "data_type",
        "n_rows",
        "n_rows - n_present AS n_missing",
    )
    output = OutputFolder(spark, output_dir)
    tables = output.write_all(
        stage_columns=lambda: table_info(stages).selectExpr(*select_exprs),
        stage_histograms=lambda: _histograms(
            {name: stages[name] for name in PLOTTED_STAGES}
        ),
    )
    missing_df = (
        tables["stage_columns"]
        .filter("stage = 'filled' AND n_missing > 0")
        .select("column_name", "n_missing")
    )
    for column, n_missing in output.write(
        "missing_after_filling", missing_df
    ).collect():
        logger.info("%s is still missing in %d rows after filling.", column, n_missing)
    return tables["stage_columns"].join(
        tables["stage_histograms"], _STAGE_COLUMN_KEYS, "left"
    )
