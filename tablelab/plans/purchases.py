"""Clean the checkout export and report on its data quality issues."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tablelab.functions.columns import conditional_update
from tablelab.functions.dates import weekday_name, year_month
from tablelab.functions.parsing import (
    DATE_FORMATS,
    coerce_numeric,
    parse_amount,
    parse_date,
    parse_timestamp,
)
from tablelab.functions.text import (
    is_valid_email,
    mask_invalid,
    standardize_category,
    standardize_title,
)
from tablelab.operators import profile, repairs
from tablelab.operators.cells import UnpivotedCells
from tablelab.operators.cleaning import deduplicate_with_counts, duplicate_report
from tablelab.operators.distributions import (
    box_stats,
    correlation_matrix,
    histogram,
    is_out_of_bounds,
)
from tablelab.operators.quantiles import tukey_fences
from tablelab.operators.relational import create_small_table, union_all, with_share
from tablelab.session import create_observation_session
from tablelab.sources.csv_files import read_csv, write_csv
from tablelab.sources.outputs import OutputFolder
from tablelab.sources.schemas import SCHEMAS
from tablelab.sources.tables import read_table
from tablelab.workspace import run_concurrently, new_temp_path, stage

# Business rules for the export: valid ranges, synonyms and placeholders for missing values.
YOUNGEST, OLDEST = 18, 100
MIN_ITEMS = 1
GENDER_SYNONYMS = {"Other": "Not Specified", "Unknown": "Not Specified"}
CATEGORY_SYNONYMS = {"N/a": "Uncategorized"}
DEFAULT_CITY = "Unknown"
MISSING_LABEL = "None"
MISSING_EMAIL = "No Email"
MASKED_EMAIL = "Invalid/No Email Provided"

NUMERIC_PARSERS = {
    "age": coerce_numeric,
    "items_purchased": coerce_numeric,
    "purchase_amount": parse_amount,
}
DATE_PARSERS = {"purchase_date": parse_date}
LABEL_NORMALIZERS = {
    "gender": partial(standardize_category, synonyms=GENDER_SYNONYMS),
    "product_category": partial(standardize_category, synonyms=CATEGORY_SYNONYMS),
    "city": partial(standardize_title, blank_as=DEFAULT_CITY),
}

# Order matters: each step runs on the output of the previous step, including imputed values.
# Median imputation does not change the median, so the first two age repairs share a step.
REPAIR_STEPS = {
    "age": (
        repairs.combine(repairs.impute_median, repairs.impute_median_above(OLDEST)),
        repairs.impute_median_below(YOUNGEST),
    ),
    "purchase_amount": (repairs.impute_mean, repairs.clamp_to_fences),
    "items_purchased": (repairs.impute_mode, repairs.clip_lower(MIN_ITEMS)),
    "rating": (repairs.impute_mode,),
}
NUMERIC_COLUMNS = tuple(REPAIR_STEPS)
LABEL_COLUMNS = tuple(LABEL_NORMALIZERS)
HISTOGRAM_BINS = 20


def parse_purchases(raw: DataFrame) -> DataFrame:
    """Deduplicate rows, parse numbers and dates, and add the ``copies`` and ``email_valid`` columns."""
    return _parse_columns(deduplicate_with_counts(raw))


def _parse_columns(
    distinct: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    numeric_exprs = {name: parse(name) for name, parse in NUMERIC_PARSERS.items()}
    date_exprs = {
        name: parse(name, date_formats) for name, parse in DATE_PARSERS.items()
    }
    return _validate_emails(distinct).withColumns(numeric_exprs | date_exprs)


def standardize_labels(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            name: F.coalesce(normalize(name), F.lit(MISSING_LABEL))
            for name, normalize in LABEL_NORMALIZERS.items()
        }
    )


@dataclass(frozen=True)
class PurchaseCleaning:
    """A cleaning run: the deduplicated, parsed and standardized rows, and the repairs fitted on them."""

    parsed: DataFrame
    fitted: repairs.FittedRepairs

    @classmethod
    def of(cls, raw: DataFrame, *, with_labels: bool = True) -> Self:
        """Parse ``raw`` and fit the repairs. Numeric reports can skip the expensive label standardization."""
        df = parse_purchases(raw)
        parsed = stage(
            standardize_labels(df) if with_labels else df.drop(*LABEL_COLUMNS)
        )
        return cls(parsed, repairs.fit_repairs(parsed, REPAIR_STEPS))

    def cleaned(self) -> DataFrame:
        """Return the cleaned table: repaired numbers, invalid emails masked, and purchase month and weekday added."""
        return _finalize_columns(self.fitted.apply(self.parsed))

    def audit(self) -> DataFrame:
        """Return one row with the number of values each step changed and the statistics it used."""
        return self.parsed.select(self._audit_figures())

    def deliver(self, path: str) -> tuple[profile.NonNullCounter, DataFrame]:
        """Write ``cleaned`` as CSV and return the non-null counts and ``audit`` metrics observed during the write."""
        observation = Observation()
        metrics = self._audit_figures()
        counter = profile.NonNullCounter(
            replace(self, parsed=self.parsed.observe(observation, *metrics)).cleaned()
        )
        write_csv(counter.rows, path, mode="overwrite")
        schema = ", ".join(map(" ".join, self.parsed.select(metrics).dtypes))
        return counter, create_small_table(
            self.parsed.sparkSession, [observation.get], schema
        )

    def _audit_figures(self) -> list[Column]:
        statistic = self.fitted.statistic
        age = F.coalesce("age", statistic("age", 0, "median"))
        amount, items = (
            self.fitted.after(name, steps=1)
            for name in ("purchase_amount", "items_purchased")
        )
        lower, upper = tukey_fences(
            *(statistic("purchase_amount", 1, name) for name in ("q1", "q3"))
        )
        metrics = {
            "rows_in": F.zeroifnull(F.sum("copies")),
            "repeats_removed": F.zeroifnull(F.sum("copies")) - F.count("*"),
            "ages_filled": F.count_if(F.isnull("age")),
            "amounts_filled": F.count_if(F.isnull("purchase_amount")),
            "items_filled": F.count_if(F.isnull("items_purchased")),
            "ratings_filled": F.count_if(F.isnull("rating")),
            "age_median": statistic("age", 0, "median"),
            "amount_mean": statistic("purchase_amount", 0, "mean"),
            "items_mode": statistic("items_purchased", 0, "mode_value"),
            "rating_mode": statistic("rating", 0, "mode_value"),
            "items_raised": F.count_if(items < MIN_ITEMS),
            "ages_replaced": F.count_if(~age.between(YOUNGEST, OLDEST)),
            "amount_lower": lower,
            "amount_upper": upper,
            "amounts_clamped": F.count_if(is_out_of_bounds(amount, lower, upper)),
            "emails_masked": F.count_if(~F.col("email_valid")),
            "dates_missing": F.count_if(F.isnull("purchase_date")),
        }
        return [metric.alias(name) for name, metric in metrics.items()]

    def before_and_after(self, describe: Callable[..., DataFrame]) -> DataFrame:
        """Apply a grouped operator to each numeric column at the 'parsed' and 'cleaned' stages."""
        numeric_df = self.parsed.select(*NUMERIC_COLUMNS)
        stages = {"parsed": numeric_df, "cleaned": self.fitted.apply(numeric_df)}
        cells = UnpivotedCells.of_tables(stages, DoubleType, "double")
        summary_df = describe(cells.rows, "value", keys=["slot"])
        return cells.name(summary_df).withColumnRenamed("table_name", "stage")


def _finalize_columns(parsed: DataFrame) -> DataFrame:
    """Mask invalid emails, add the purchase month and weekday, and drop the helper columns."""
    column_exprs = {
        "email": mask_invalid("email", F.col("email_valid"), MASKED_EMAIL),
        "purchase_month": F.month("purchase_date"),
        "purchase_day_of_week": weekday_name("purchase_date"),
    }
    return parsed.withColumns(column_exprs).drop("copies", "email_valid")


def _validate_emails(rows: DataFrame) -> DataFrame:
    return rows.withColumn("email_valid", is_valid_email("email"))


def _count_invalid_emails(validated_df: DataFrame) -> DataFrame:
    # Group all valid addresses under a null key so they count towards the total without being shuffled.
    invalid_email = F.when(
        ~F.col("email_valid"), F.coalesce("email", F.lit(MISSING_EMAIL))
    ).alias("email")
    counts = validated_df.groupBy(invalid_email).agg(F.count("*").alias("n"))
    return with_share(counts, "n").filter("email IS NOT NULL")


def _count_raw_values(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Count non-null raw values per column, so that callers parse each distinct value only once."""
    counts = profile.count_values(read_table(spark, data_dir, "purchases"), columns)
    return counts.filter("value IS NOT NULL").withColumnRenamed("value", "raw_value")


def _parse_raw_value(parsers: Mapping[str, Callable[[str], Column]]) -> Column:
    rules = (
        (F.col("column_name") == name, parse("raw_value"))
        for name, parse in parsers.items()
    )
    return conditional_update(F.lit(None), *rules)


def _fit_cleaning(
    spark: SparkSession, data_dir: str, *, with_labels: bool = False
) -> PurchaseCleaning:
    return PurchaseCleaning.of(
        read_table(spark, data_dir, "purchases"), with_labels=with_labels
    )


def purchase_cleaning_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Clean the raw export into a 13-column table and write it as CSV, along with data quality reports.

    The export is scanned once in full, once for its string columns and once for ``rating``, its only numeric measure.
    All counts are collected as observed metrics while the parsed and cleaned rows are written.
    """
    observation_session = create_observation_session(spark)
    parsed_path = new_temp_path(spark, "parsed")
    raw = read_table(observation_session, data_dir, "purchases")
    output = OutputFolder(observation_session, output_dir)
    raw_counter = profile.NonNullCounter(
        deduplicate_with_counts(raw), raw.columns, weight="copies"
    )
    parsed, raw_numeric_df = run_concurrently(
        observation_session,
        lambda: stage(
            standardize_labels(_parse_columns(raw_counter.rows, date_formats)),
            parsed_path,
        ),
        lambda: stage(raw.select("rating")),
    )
    cleaning, _ = run_concurrently(
        observation_session,
        lambda: _repair_and_publish(parsed, raw_counter, raw_numeric_df, output),
        lambda: output.write_all(
            text_summary=lambda: profile.describe_categorical(
                {"raw": raw, "cleaned": _finalize_columns(parsed)}
            ),
            invalid_emails=lambda: _count_invalid_emails(parsed),
        ),
    )
    return replace(
        cleaning, parsed=spark.read.schema(parsed.schema).parquet(parsed_path)
    ).cleaned()


def _repair_and_publish(
    parsed: DataFrame,
    raw_counter: profile.NonNullCounter,
    raw_numeric_df: DataFrame,
    output: OutputFolder,
) -> PurchaseCleaning:
    """Fit the repairs and write all outputs that depend on them."""
    cleaning = PurchaseCleaning(parsed, repairs.fit_repairs(parsed, REPAIR_STEPS))

    def write_cleaned_and_reports() -> None:
        counter, audit_df = cleaning.deliver(output.path("cleaned_purchases"))
        info_df = profile.table_info({"raw": raw_counter, "cleaned": counter})
        missing_df = profile.missing_report(info_df)
        output.write_all(
            audit=lambda: audit_df,
            column_types=lambda: info_df,
            missing_values=lambda: missing_df,
        )

    def write_numeric_summary() -> None:
        tables = {
            "raw": raw_numeric_df,
            "cleaned": cleaning.cleaned().drop("transaction_id", "customer_id"),
        }
        output.write("numeric_summary", profile.describe_numeric(tables))

    run_concurrently(output.spark, write_cleaned_and_reports, write_numeric_summary)
    return cleaning


def purchase_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the cleaning pipeline changed and which statistics it used."""
    return _fit_cleaning(spark, data_dir).audit()


def purchase_histograms_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the numeric columns at the 'parsed' and 'cleaned' stages."""
    bins = _fit_cleaning(spark, data_dir).before_and_after(
        partial(histogram, bins=HISTOGRAM_BINS)
    )
    return bins.drop("density")


def purchase_box_stats_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the parsed and cleaned numeric columns to show the effect on outliers."""
    return _fit_cleaning(spark, data_dir).before_and_after(box_stats)


def cleaned_purchase_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between the numeric columns of the cleaned purchases."""
    return correlation_matrix(
        _fit_cleaning(spark, data_dir).cleaned(), [*NUMERIC_COLUMNS, "purchase_month"]
    )


def cleaned_purchase_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked value counts of the standardized categories and weekday to show which spellings remain."""
    cleaned_df = _fit_cleaning(spark, data_dir, with_labels=True).cleaned()
    return profile.value_counts(cleaned_df, [*LABEL_COLUMNS, "purchase_day_of_week"])


def purchase_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate transaction IDs and how many of their rows are exact duplicates."""
    return duplicate_report(read_table(spark, data_dir, "purchases"), "transaction_id")


def purchase_type_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed value of each raw number, amount and date string, or null if parsing fails."""
    parsed_exprs = {
        "number_value": _parse_raw_value(NUMERIC_PARSERS),
        "date_value": _parse_raw_value(DATE_PARSERS),
    }
    return _count_raw_values(
        spark, data_dir, [*NUMERIC_PARSERS, *DATE_PARSERS]
    ).withColumns(parsed_exprs)


def timestamp_text_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed timestamp of each raw purchase date and each year-month key of the sales trend."""
    sources = {
        "purchase_date": read_table(spark, data_dir, "purchases").select(
            "purchase_date"
        ),
        "order_month": read_table(spark, data_dir, "shop_orders").select(
            year_month("ordered_at")
        ),
    }
    values = union_all(
        {name: df.toDF("raw_value").dropna() for name, df in sources.items()}, "source"
    )
    counts = values.groupBy("source", "raw_value").agg(F.count("*").alias("n"))
    return counts.withColumn("parsed_at", parse_timestamp("raw_value"))


def purchase_category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw gender, category and city value with its standardized form and count."""
    standard_value = _parse_raw_value(LABEL_NORMALIZERS).alias("standard_value")
    return _count_raw_values(spark, data_dir, LABEL_COLUMNS).select(
        "column_name", "raw_value", standard_value, "n"
    )


def invalid_email_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the email values that fail validation, with their count and share of the deduplicated rows."""
    return _count_invalid_emails(
        _validate_emails(read_table(spark, data_dir, "purchases").distinct())
    )


def purchases_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw purchases as CSV and read them back."""
    path = OutputFolder(spark, output_dir).path("purchases_csv")
    write_csv(read_table(spark, data_dir, "purchases"), path, mode="overwrite")
    return read_csv(spark, path, SCHEMAS["purchases"])
