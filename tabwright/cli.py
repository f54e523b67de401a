"""Command-line interface: ``python -m tabwright <job> <source> <output>``."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import FractionalType

from tabwright.functions.columns import get_columns_by_type
from tabwright.functions.text import format_metric
from tabwright.plans.cells.jobs import run_cell_screening, run_cell_screening_archive
from tabwright.plans.churn import feed
from tabwright.plans.churn.jobs import run_churn_modelling, run_churn_tuning
from tabwright.plans.churn.subscribers import load_subscribers
from tabwright.plans.creatures import run_creature_roster
from tabwright.plans.scores import start_score_monitor
from tabwright.plans.wine.structure import run_wine_structure
from tabwright.session import build_session
from tabwright.sources.runs import JobRun
from tabwright.sources.tables import Source


def train_churn_model(spark: SparkSession, source: str | Source, output: str) -> None:
    """Fit the model that scores the subscriber feed, and save it as <output>/models/churn."""
    run = JobRun(spark, output)
    subscribers = load_subscribers(spark, run.quarantining(source))
    run.write_model(feed.CHURN_MODEL, feed.fit_churn_model(subscribers))
    run.finish()


BATCH_JOBS: dict[str, Callable] = {
    "churn-modelling": run_churn_modelling,
    "churn-tuning": run_churn_tuning,
    "churn-model": train_churn_model,
    "cell-screening": run_cell_screening,
    "cell-screening-archive": run_cell_screening_archive,
    "wine-structure": run_wine_structure,
    "creature-roster": run_creature_roster,
}
STREAMS: dict[str, Callable] = {
    "contract-totals": feed.start_contract_totals,
    "churn-risk": feed.start_churn_risk,
    "score-monitor": start_score_monitor,
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tabwright", description="Run a job or a stream."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in (BATCH_JOBS | STREAMS).items():
        subparser = subparsers.add_parser(name, help=job.__doc__.splitlines()[0])
        source_help = (
            "folder of Parquet files"
            if name in STREAMS
            else "Parquet table or headered CSV"
        )
        subparser.add_argument("source", help=source_help)
        subparser.add_argument("output", help="folder to write to")
        if name in STREAMS:
            interval_help = "keep running with this trigger, such as '1 minute'; else catch up and stop"
            subparser.add_argument("--interval", help=interval_help)
        else:
            multi_line_help = (
                "quoted CSV fields may span lines; each file is then read by one task"
            )
            subparser.add_argument(
                "--multi-line", action="store_true", help=multi_line_help
            )
        if job is feed.start_churn_risk:
            subparser.add_argument(
                "--model-path", required=True, help="saved by churn-model"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and print the first rows of its result."""
    args = vars(_parser().parse_args(argv))
    job_name = args.pop("job")
    spark = build_session(f"tabwright {job_name}")
    if job_name in STREAMS:
        STREAMS[job_name](spark, **args).awaitTermination()
        return
    source = Source(args["source"], args["multi_line"])
    if (df := BATCH_JOBS[job_name](spark, source, args["output"])) is not None:
        formatted = {
            c: format_metric(col(c), 4) for c in get_columns_by_type(df, FractionalType)
        }
        df.withColumns(formatted).show(truncate=False)
