"""Command-line interface for the three text file reports and for jobs on a data directory."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from halfstar.errors import DataCheckError
from halfstar.functions.scale import RatingScale
from halfstar.plans import text_reports, text_split
from halfstar.plans.registry import JOBS
from halfstar.session import build_session
from halfstar.sources.scratch import scratch_scope
from halfstar.sources.tables import SCHEMAS

_MAX_DISPLAY_ROWS = 25


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show the first rows of its result, and return the exit code."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    if command is None:
        print(
            "\n".join(f"{name}: {_get_doc_summary(job)}" for name, job in JOBS.items())
        )
        return 0
    if "job" in options:
        supported = {
            "job",
            "result",
            *inspect.signature(JOBS[options["job"]]).parameters,
        }
        if unsupported := sorted(options.keys() - supported):
            parser.error(f"{options['job']} does not take: {', '.join(unsupported)}")
        if "output_dir" in supported and "output_dir" not in options:
            parser.error(
                f"{options['job']} keeps what it writes, so it needs --output-dir"
            )

    logging.basicConfig(format="%(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope(spark):
            command(spark, **options).show(_MAX_DISPLAY_ROWS, truncate=60)
    except (DataCheckError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run_predictors(
    spark: SparkSession, runs: str | None = None, **options: Any
) -> DataFrame:
    """Report the mean absolute error of the five predictors."""
    runs_df = (
        spark.read.schema(SCHEMAS["predictor_runs"]).parquet(runs) if runs else None
    )
    return text_reports.report_predictions(spark, runs=runs_df, **options)


def _run_job(
    spark: SparkSession, job: str, result: str | None = None, **options: Any
) -> DataFrame:
    """Run a job on the Parquet tables in a data directory."""
    result_df = JOBS[job](spark, **options)
    if result is None:
        return result_df
    result_df.write.parquet(result)
    return spark.read.parquet(result)


def rating_scale(text: str) -> RatingScale:
    """Parse a `LOW:HIGH` string into a rating scale."""
    low, high = text.split(":")
    return RatingScale(float(low), float(high))


def _get_doc_summary(func: Callable[..., DataFrame]) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="halfstar", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("jobs", help="List the jobs.").set_defaults(command=None)

    def add_command(
        name: str, func: Callable[..., DataFrame]
    ) -> Callable[..., argparse.Action]:
        # Suppress omitted options so that the function's own defaults apply.
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(func), argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(command=func)
        add_arg = subparser.add_argument
        add_arg(
            "--scale",
            type=rating_scale,
            metavar="LOW:HIGH",
            help="the rating scale, if not 1:5",
        )
        return add_arg

    def add_job(
        name: str, func: Callable[..., DataFrame]
    ) -> Callable[..., argparse.Action]:
        add_arg = add_command(name, func)
        add_arg("--output-dir", help="folder for the tables that the run keeps")
        add_arg(
            "--strict", action="store_true", help="fail on a bad line or failed check"
        )
        return add_arg

    def add_report(
        name: str, func: Callable[..., DataFrame]
    ) -> Callable[..., argparse.Action]:
        add_arg = add_job(name, func)
        add_arg("--json", dest="report_path", help="where to write the report")
        return add_arg

    add_option = add_command("split", text_split.split_ratings)
    add_option(
        "--data", dest="ratings", required=True, help="Parquet table of dated ratings"
    )
    add_option(
        "--output-dir",
        required=True,
        help="folder for the two files and the quarantine",
    )
    add_option(
        "--held-out", dest="share", type=Fraction, help="share to test on, if not 0.2"
    )

    add_option = add_report("statistics", text_reports.report_statistics)
    add_option("--data", dest="ratings", required=True, help="tab-separated ratings")
    add_option("--expected-lines", type=int)

    add_option = add_report("predict", _run_predictors)
    add_option("--train", required=True, help="tab-separated ratings to fit on")
    add_option("--test", required=True, help="tab-separated ratings to measure on")
    add_option("--runs", help="Parquet table of run times to add to the report")
    add_option(
        "--timed-runs", type=int, help="without --runs, time each predictor this often"
    )
    add_option("--expected-train-lines", type=int)
    add_option("--expected-test-lines", type=int)

    add_option = add_report("recommend", text_reports.report_recommendations)
    add_option("--data", dest="ratings", required=True, help="tab-separated ratings")
    add_option(
        "--personal",
        dest="sheet",
        required=True,
        help="sheet of item,title,rating lines",
    )
    add_option("--user-id", type=int, help="id to give the sheet's owner")
    add_option("-n", type=int, help="length of each list")
    add_option("--expected-lines", type=int)
    add_option("--expected-sheet-lines", type=int)

    add_option = add_job("run", _run_job)
    add_option(
        "job", choices=JOBS, metavar="job", help="a name that the command jobs lists"
    )
    add_option("--data-dir", required=True, help="folder of Parquet tables")
    add_option("--result", help="new folder to write the whole result to, as Parquet")
    add_option("-n", type=int, help="length of each list")
    return parser
