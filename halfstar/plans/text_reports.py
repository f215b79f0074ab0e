"""Build the statistics, prediction and recommendation JSON reports from text input.

Each input is a path to a text file or directory, or a DataFrame of `line_id` and `line`. Lines are
parsed once and stored in `output_dir`, with invalid lines quarantined. With `strict`, any invalid
line fails the run. A mismatch with an expected line count also fails it. An existing report at
`report_path` is overwritten only if the run succeeds.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from halfstar.functions.scale import FIVE_STAR_SCALE, RatingScale
from halfstar.operators.baseline import BaselineModel
from halfstar.operators.catalog import with_titles_broadcast
from halfstar.operators.cleaning import select_rating_pairs
from halfstar.operators.durations import summarize_durations, time_predictors
from halfstar.operators.evaluation import compare_predictors
from halfstar.operators.personal import (
    append_ratings,
    recommend_for_user,
    summarize_sheet,
)
from halfstar.operators.statistics import mean_spread
from halfstar.plans.inputs import SHEET_USER_ID, open_output_store
from halfstar.sources import json_reports, text
from halfstar.sources.ingest import load_lines
from halfstar.sources.scratch import materialize

log = logging.getLogger(__name__)

LineSource = str | DataFrame


def report_statistics(
    spark: SparkSession,
    ratings: LineSource,
    report_path: str | None = None,
    *,
    strict: bool = False,
    expected_lines: int | None = None,
    scale: RatingScale = FIVE_STAR_SCALE,
    output_dir: str | None = None,
) -> DataFrame:
    """Report the global mean and how far user and item means deviate from it."""
    parsed_df = _read_rating_lines(spark, ratings, scale)
    with open_output_store(spark, output_dir).publishing() as txn:
        lines = load_lines(
            txn, "ratings", parsed_df, strict=strict, expected_lines=expected_lines
        )
        txn.replace("statistics", mean_spread(lines.typed))
    stats_df = txn.read("statistics")
    if report_path:
        document = json_reports.build_statistics_document(stats_df.collect())
        json_reports.write_report(spark, document, report_path)
    return stats_df


def report_predictions(
    spark: SparkSession,
    train: LineSource,
    test: LineSource,
    report_path: str | None = None,
    *,
    runs: DataFrame | None = None,
    timed_runs: int = 0,
    strict: bool = False,
    expected_train_lines: int | None = None,
    expected_test_lines: int | None = None,
    scale: RatingScale = FIVE_STAR_SCALE,
    output_dir: str | None = None,
) -> DataFrame:
    """Report the mean absolute error of the five predictors.

    The JSON report also includes run times, taken from `runs` if provided, or otherwise measured
    by running each predictor `timed_runs` times.
    """
    inputs = {
        "train": (train, expected_train_lines),
        "test": (test, expected_test_lines),
    }
    with open_output_store(spark, output_dir).publishing() as txn:
        train_df, test_df = (
            load_lines(
                txn,
                name,
                _read_rating_lines(spark, source, scale),
                strict=strict,
                expected_lines=count,
            ).typed
            for name, (source, count) in inputs.items()
        )
        txn.replace(
            "errors", compare_predictors(BaselineModel.fit(train_df, scale), test_df)
        )
    errors = txn.read("errors")
    if report_path:
        document = json_reports.build_errors_document(errors.collect())
        if runs is None and timed_runs:
            runs = time_predictors(
                train_df, select_rating_pairs(test_df), timed_runs, scale
            )
        if runs is not None:
            reported_runs = runs.where(col("predictor").isin(*json_reports.METHODS))
            document |= json_reports.build_durations_document(
                summarize_durations(reported_runs).collect()
            )
        json_reports.write_report(spark, document, report_path)
    return errors


def report_recommendations(
    spark: SparkSession,
    ratings: LineSource,
    sheet: LineSource,
    report_path: str | None = None,
    *,
    user_id: int = SHEET_USER_ID,
    n: int = 5,
    strict: bool = False,
    expected_lines: int | None = None,
    expected_sheet_lines: int | None = None,
    scale: RatingScale = FIVE_STAR_SCALE,
    output_dir: str | None = None,
) -> DataFrame:
    """Report the sheet user's top `n` items and titles, with and without the popularity penalty.

    The sheet provides both the user's ratings and the title catalog. A summary of those ratings is
    logged and stored in the `profile` table.
    """
    parsed_df = _read_rating_lines(spark, ratings, scale)
    sheet_lines = (
        text.read_numbered_lines(spark, sheet) if isinstance(sheet, str) else sheet
    )
    with open_output_store(spark, output_dir).publishing() as txn:
        lines = load_lines(
            txn, "ratings", parsed_df, strict=strict, expected_lines=expected_lines
        )
        entries = load_lines(
            txn,
            "sheet",
            text.parse_sheet_lines(sheet_lines, scale),
            strict=strict,
            expected_lines=expected_sheet_lines,
        ).rows
        txn.replace("profile", summarize_sheet(entries))
        log.info("personal ratings: %s", txn.read("profile").first().asDict())

        all_ratings = append_ratings(
            lines.typed, text.extract_sheet_ratings(entries, user_id)
        )
        model = BaselineModel.fit(all_ratings, scale)
        top_items = materialize(recommend_for_user(model, all_ratings, user_id, n))
        txn.replace(
            "recommendations",
            with_titles_broadcast(top_items, text.extract_sheet_catalog(entries)),
        )
    recommendations = txn.read("recommendations")
    if report_path:
        document = json_reports.build_recommendations_document(
            recommendations.collect()
        )
        json_reports.write_report(spark, document, report_path)
    return recommendations


def _read_rating_lines(
    spark: SparkSession, source: LineSource, scale: RatingScale
) -> DataFrame:
    lines = text.read_lines(spark, source) if isinstance(source, str) else source
    return text.parse_rating_lines(lines.select("line_id", "line"), scale)
