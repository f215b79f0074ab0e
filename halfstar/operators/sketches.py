"""Approximate distinct counts, quantiles and frequent items using fixed-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    concat_ws,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    quarter,
    spark_partition_id,
    to_date,
    year,
)

from halfstar.operators.baseline import BaselineModel
from halfstar.operators.evaluation import abs_error
from halfstar.operators.reshape import aggregate_cases
from halfstar.operators.skew import get_shuffle_partitions
from halfstar.operators.trends import filter_dated_ratings

# 2^13 registers give a standard error of 1.2%; low-cardinality sketches are exact and much smaller.
HLL_BITS = 13
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000


def quarterly_rater_sketches(ratings: DataFrame) -> DataFrame:
    """Compute `n_ratings` and an HLL sketch of `raters` per item and `quarter` (e.g. 2024-Q1)."""
    rating_date = to_date("rated_at")
    return (
        filter_dated_ratings(ratings)
        .groupBy(
            "item_id",
            year(rating_date).alias("year"),
            quarter(rating_date).alias("quarter"),
        )
        .agg(
            count("*").alias("n_ratings"),
            hll_sketch_agg("user_id", HLL_BITS).alias("raters"),
        )
        .withColumn("quarter", concat_ws("-Q", "year", "quarter"))
        .drop("year")
    )


def estimate_distinct_raters(
    sketches: DataFrame, quarters: Sequence[str] | None = None
) -> DataFrame:
    """Return each item's `n_ratings` and `approx_users` across `quarters` (default: all)."""
    selected_sketches = (
        sketches if quarters is None else sketches.where(col("quarter").isin(*quarters))
    )
    return selected_sketches.groupBy("item_id").agg(
        F.sum("n_ratings").alias("n_ratings"),
        hll_sketch_estimate(hll_union_agg("raters")).alias("approx_users"),
    )


def estimate_raters_by_time_span(sketches: DataFrame) -> DataFrame:
    """Estimate each item's distinct raters per quarter and overall (time span `all`)."""
    quarterly = sketches.select(
        "item_id",
        col("quarter").alias("time_span"),
        "n_ratings",
        hll_sketch_estimate("raters").alias("approx_users"),
    )
    return quarterly.unionByName(
        estimate_distinct_raters(sketches).withColumn("time_span", lit("all"))
    )


def error_quantiles(
    model: BaselineModel, test: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of each built-in predictor's absolute error in one pass over `test`."""
    probabilities = [percentile / 100 for percentile in percentiles]
    cases = {
        name: {
            "n_scored": count(prediction),
            "abs_error": percentile_approx(
                abs_error(prediction), probabilities, QUANTILE_ACCURACY
            ),
        }
        for name, prediction in model.predictions.by_name().items()
    }
    return (
        aggregate_cases(model.with_statistics(test), "predictor", cases)
        .where(col("n_scored") > 0)
        .withColumn("pct", lit(list(percentiles)))
        .select("predictor", "n_scored", inline(arrays_zip("pct", "abs_error")))
        .select("predictor", "pct", "n_scored", "abs_error")
    )


def frequent_items(ratings: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return all items with at least a `min_support` share of ratings, and none below half of that.

    Counts come from a frequent-items sketch, with an error under `min_support / 4` of all ratings.
    Sketches are merged in two stages so that no single task merges one from every input split.
    """
    # The sketch's error is at most 3.5 divided by the number of items it tracks.
    max_items_tracked = math.ceil(3.5 / (min_support / 4))
    top_k = math.ceil(2 / min_support)
    merge_group = spark_partition_id() % get_shuffle_partitions(ratings.sparkSession)
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("item_id"), lit(max_items_tracked)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
    )
    estimates = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    return (
        ratings.withColumn("group", merge_group)
        .groupBy("group")
        .agg(count("*").alias("n_total"), partial_sketch.alias("sketch"))
        # Without a key, an empty partition would emit an empty sketch, which Spark fails to merge.
        .groupBy(lit("all"))
        .agg(F.sum("n_total").alias("n_total"), merged_sketch.alias("sketch"))
        .select(inline(estimates), "n_total")
        .toDF("item_id", "approx_count", "n_total")
        .where(col("approx_count") >= 0.75 * min_support * col("n_total"))
    )
