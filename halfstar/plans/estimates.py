"""Jobs that approximate results too expensive to compute exactly at scale."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import bootstrap, lookalikes, sketches
from halfstar.plans import inputs


def approx_distinct_raters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each item's distinct rater count, per quarter and overall, from stored sketches."""
    quarterly_sketches = sketches.quarterly_rater_sketches(
        inputs.history(spark, data_dir)
    )
    stored_sketches = inputs.open_output_store(spark, output_dir).publish(
        "sketches", quarterly_sketches
    )
    return sketches.estimate_raters_by_time_span(stored_sketches)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each predictor's absolute error, which MAE hides."""
    model = inputs.fit_baseline_on_history(spark, data_dir)
    return sketches.error_quantiles(model, inputs.held_out(spark, data_dir))


def approx_popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with at least 0.2% of all ratings, without counting every item."""
    return sketches.frequent_items(inputs.history(spark, data_dir))


def approx_lookalike_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users whose rated items have a Jaccard similarity of at least 0.8."""
    return lookalikes.find_lookalike_users(inputs.history(spark, data_dir))


def bootstrap_mae_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for the baseline's mean absolute error."""
    model = inputs.fit_baseline_on_history(spark, data_dir)
    return bootstrap.mae_interval(model, inputs.held_out(spark, data_dir))
