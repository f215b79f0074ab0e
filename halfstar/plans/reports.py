"""Statistics, prediction and recommendation report jobs for a data directory's text dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from halfstar.operators.statistics import mean_spread
from halfstar.plans import inputs, text_reports
from halfstar.sources import json_reports
from halfstar.sources.tables import read_table


def statistics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The global mean and the spread of user and item means, also written as statistics.json."""
    store_path = inputs.open_output_store(spark, output_dir).path
    lines = read_table(spark, data_dir, "rating_lines")
    return text_reports.report_statistics(
        spark, lines, f"{store_path}/statistics.json", output_dir=store_path
    )


def prediction_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the five predictors' errors on the test set, and write predictions.json."""
    store_path = inputs.open_output_store(spark, output_dir).path
    lines = read_table(spark, data_dir, "rating_lines")
    train, test = (lines.where(col("file_name") == name) for name in ("train", "test"))
    runs = read_table(spark, data_dir, "predictor_runs")
    return text_reports.report_predictions(
        spark,
        train,
        test,
        f"{store_path}/predictions.json",
        runs=runs,
        output_dir=store_path,
    )


def recommendation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the sheet user's two top-five lists with titles, and write recommendations.json."""
    store_path = inputs.open_output_store(spark, output_dir).path
    lines, sheet = (
        read_table(spark, data_dir, name) for name in ("rating_lines", "sheet_lines")
    )
    return text_reports.report_recommendations(
        spark, lines, sheet, f"{store_path}/recommendations.json", output_dir=store_path
    )


def write_report_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The statistics report of the typed rating history, also written as statistics.json."""
    store = inputs.open_output_store(spark, output_dir)
    stats_df = store.publish("statistics", mean_spread(inputs.history(spark, data_dir)))
    document = json_reports.build_statistics_document(stats_df.collect())
    json_reports.write_report(spark, document, f"{store.path}/statistics.json")
    return stats_df
