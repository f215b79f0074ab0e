"""Global, per-user and per-item mean ratings and their distributions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    count,
    count_distinct,
    stddev_pop,
    when,
)

from halfstar.functions.numeric import floor_to_bucket
from halfstar.operators.cleaning import RATING_COLUMNS
from halfstar.operators.reshape import aggregate_cases, explode_cases
from halfstar.operators.skew import count_by

# A mean is close to the global mean if their absolute difference is strictly less than this.
CLOSE_MEAN_THRESHOLD = 0.5
ENTITY_KEYS = {"users": "user_id", "items": "item_id"}


def global_mean(ratings: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the mean of all ratings."""
    return ratings.agg(avg("rating").alias("global_mean"))


def mean_by(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute `n_ratings` and `mean_rating` grouped by `keys`."""
    return ratings.groupBy(*keys).agg(
        count("*").alias("n_ratings"), avg("rating").alias("mean_rating")
    )


def rating_metrics() -> list[Column]:
    """Return the aggregates `n_ratings`, `mean_rating`, `min_rating` and `max_rating`."""
    return [
        count("rating").alias("n_ratings"),
        avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    ]


def rating_profile(ratings: DataFrame) -> DataFrame:
    """Compute the count, mean, minimum and maximum of each user's ratings."""
    return ratings.groupBy("user_id").agg(*rating_metrics())


def user_profiles(
    ratings: DataFrame, threshold: float = CLOSE_MEAN_THRESHOLD
) -> DataFrame:
    """Compute per-user counts and rating statistics, flagging means close to the global mean."""
    rating_count, *other_metrics = rating_metrics()
    partitioned = count_by(ratings, "user_id", "n_ratings").spread(
        ratings.select(*RATING_COLUMNS)
    )
    profiles = partitioned.groupBy("user_id").agg(
        rating_count, count_distinct("item_id").alias("n_items"), *other_metrics
    )
    return profiles.withColumn(
        "is_close", _is_near_global_mean(global_mean(ratings).scalar(), threshold)
    )


def item_profiles(
    ratings: DataFrame, threshold: float = CLOSE_MEAN_THRESHOLD
) -> DataFrame:
    """Compute per-item counts, mean and standard deviation, flagging means near the global mean."""
    profiles = ratings.groupBy("item_id").agg(
        count("*").alias("n_ratings"),
        count_distinct("user_id").alias("n_users"),
        avg("rating").alias("mean_rating"),
        stddev_pop("rating").alias("stddev_rating"),
    )
    return profiles.withColumn(
        "is_close", _is_near_global_mean(global_mean(ratings).scalar(), threshold)
    )


def mean_spread(
    ratings: DataFrame, threshold: float = CLOSE_MEAN_THRESHOLD
) -> DataFrame:
    """Summarize the spread of user means and item means around the global mean, in one row each.

    Every user or item is weighted equally, so `mean_of_means` usually differs from the global mean.
    """

    def build_metrics(entity: str) -> dict[str, Column]:
        mean = when(col("side") == entity, col("mean_rating"))
        is_close = when(
            col("side") == entity, _is_near_global_mean(col("global_mean"), threshold)
        )
        return {
            "global_mean": F.max("global_mean"),
            "n_keys": count(mean),
            "min_mean": F.min(mean),
            "max_mean": F.max(mean),
            "mean_of_means": avg(mean),
            "close_ratio": avg(is_close.cast("double")),
            "all_close": bool_and(is_close),
        }

    return aggregate_cases(
        _compute_user_and_item_means(ratings),
        "side",
        {entity: build_metrics(entity) for entity in ENTITY_KEYS},
    )


def mean_distribution(ratings: DataFrame, bucket_width: float = 0.25) -> DataFrame:
    """Build histograms of user means and item means, bucketed by offset from the global mean."""
    bucket = floor_to_bucket(
        col("mean_rating") - col("global_mean"), bucket_width
    ).alias("band")
    histogram = (
        _compute_user_and_item_means(ratings)
        .groupBy("side", bucket)
        .agg(count("*").alias("n_keys"), F.sum("n_ratings").alias("n_ratings"))
    )
    entity_window = Window.partitionBy("side")
    total = F.sum("n_keys").over(entity_window)
    return histogram.withColumns(
        {
            "share": col("n_keys") / total,
            "cumulative_share": F.sum("n_keys").over(entity_window.orderBy("band"))
            / total,
        }
    )


def _compute_user_and_item_means(ratings: DataFrame) -> DataFrame:
    """Compute all user and item means in a single shuffle and add a `global_mean` column."""
    entity_ids = explode_cases(
        "side", {entity: {"id": col(key)} for entity, key in ENTITY_KEYS.items()}
    )
    means = mean_by(ratings.select(entity_ids, "rating"), "side", "id")
    return means.withColumn("global_mean", global_mean(ratings).scalar())


def _is_near_global_mean(overall_mean: Column, threshold: float) -> Column:
    return F.abs(col("mean_rating") - overall_mean) < threshold
