"""Run a job from the command line: ``python -m tablelab JOB --input DIR --output DIR``."""

import argparse
import inspect
import json
from collections.abc import Sequence

from tablelab.plans.customer_churn import customer_churn_job, customer_churn_scoring
from tablelab.plans.employee_churn import (
    employee_churn_job,
    employee_churn_scoring,
    employee_forest_depth_job,
)
from tablelab.plans.experiments import ab_test_job
from tablelab.plans.fraud import fraud_detection_job, fraud_scoring
from tablelab.plans.movies import movie_recommendation_job, recommendation_backtest_job
from tablelab.plans.order_ingestion import order_ingestion_job
from tablelab.plans.purchase_stages import purchase_cleaning_stages_job
from tablelab.plans.purchases import purchase_cleaning_job
from tablelab.plans.reviews import review_sentiment_job
from tablelab.plans.sales_overview import sales_exploration_job
from tablelab.plans.sales_series import daily_sales_analysis_job
from tablelab.plans.scoring_inputs import scoring_input_check_job
from tablelab.session import build_session
from tablelab.streaming.daily_sales import daily_sales_merge
from tablelab.streaming.movies import movie_recommendation_stream, ratings_upsert_stream
from tablelab.streaming.scoring import (
    customer_churn_scoring_stream,
    employee_churn_scoring_stream,
    fraud_scoring_stream,
    review_sentiment_stream,
)
from tablelab.streaming.totals import ab_test_stream, monthly_sales_stream

JOBS = (
    order_ingestion_job,
    purchase_cleaning_job,
    purchase_cleaning_stages_job,
    sales_exploration_job,
    daily_sales_analysis_job,
    ab_test_job,
    review_sentiment_job,
    movie_recommendation_job,
    recommendation_backtest_job,
    customer_churn_job,
    employee_churn_job,
    employee_forest_depth_job,
    fraud_detection_job,
    scoring_input_check_job,
    customer_churn_scoring,
    employee_churn_scoring,
    fraud_scoring,
    customer_churn_scoring_stream,
    employee_churn_scoring_stream,
    fraud_scoring_stream,
    review_sentiment_stream,
    movie_recommendation_stream,
    ratings_upsert_stream,
    ab_test_stream,
    monthly_sales_stream,
    daily_sales_merge,
)

# A job exposes an option only if it has a parameter of the same name.
OPTIONS = {
    "alpha": (float, "significance level, from 0.01 to 0.10"),
    "window": (int, "rows in the moving average, from 3 to 30"),
    "horizon": (int, "days to forecast, from 1 to 30"),
    "top_n": (int, "recommendations per request"),
    "depth": (int, "most splits from a tree's root to a leaf, from 1 to 30"),
    "depths": (json.loads, "depth limits to compare, such as '[5, 10, 15]'"),
    "ranges": (
        json.loads,
        "lowest and highest allowed value by column, such as '{\"age\": [20, 65]}'",
    ),
    "date_formats": (
        json.loads,
        "layouts of the dates, of which the first that fits counts: '[\"dd.MM.yyyy\"]'",
    ),
    "buckets": (
        int,
        "parts of the stored table, each of which is compacted on its own",
    ),
    "model_dir": (
        str,
        "output folder of the job that stored the model; without it one is trained first",
    ),
    "files_per_batch": (int, "most input files in one batch"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the first line of the job's docstring as help."""
    parser = argparse.ArgumentParser(
        prog="tablelab", description="Run one of the library's Spark jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=summary
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input", dest="data_dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", dest="output_dir", required=True, help="folder for the results"
        )
        for name, parameter in inspect.signature(job).parameters.items():
            if name in OPTIONS:
                arg_type, help_text = OPTIONS[name]
                flag = "--" + name.replace("_", "-")
                subparser.add_argument(
                    flag, type=arg_type, default=parameter.default, help=help_text
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job in a Spark session with the library's default configuration."""
    job_args = vars(build_parser().parse_args(argv))
    job = job_args.pop("job")
    job(build_session(), **job_args)
    print(f"{job.__name__}: results are in {job_args['output_dir']}")
