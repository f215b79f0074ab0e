"""Rating trends over time. Rows with a null `rated_at` are excluded.

Every window runs over rows pre-aggregated by day or month, so partition size is bounded by the
number of periods, regardless of how many ratings an item or user has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    isnotnull,
    lag,
    lit,
    month,
    to_date,
    trunc,
    unix_date,
    when,
    year,
)


def filter_dated_ratings(ratings: DataFrame) -> DataFrame:
    """Return the ratings with a non-null `rated_at`."""
    return ratings.where(isnotnull("rated_at"))


def period_start(unit: str) -> Column:
    """Truncate `rated_at` to the first day of its month, quarter or year."""
    return trunc(to_date("rated_at"), unit)


def rating_bursts(
    ratings: DataFrame, lookback_days: int = 28, factor: int = 10, min_ratings: int = 5
) -> DataFrame:
    """Find days when an item's rating count is at least `factor` times its trailing daily average."""
    daily = _aggregate_by_period(
        ratings, "item_id", to_date("rated_at").alias("rated_on")
    )
    lookback_window = (
        Window.partitionBy("item_id")
        .orderBy(unix_date("rated_on"))
        .rangeBetween(-lookback_days, -1)
    )
    count = col("n_ratings")
    return daily.select(
        "item_id",
        "rated_on",
        count,
        (col("total") / count).alias("mean_rating"),
        coalesce(F.sum(count).over(lookback_window), lit(0)).alias("prior_count"),
        (
            F.sum("total").over(lookback_window) / F.sum(count).over(lookback_window)
        ).alias("prior_mean"),
    ).where(
        (count >= min_ratings) & (lookback_days * count >= factor * col("prior_count"))
    )


def compute_monthly_trend(ratings: DataFrame) -> DataFrame:
    """Compute each item's monthly and cumulative count and mean, plus the previous month's mean."""
    monthly = _aggregate_by_period(
        ratings, "item_id", period_start("month").alias("month_start")
    )
    item_window = Window.partitionBy("item_id").orderBy("month_start")
    cumulative_window = item_window.rowsBetween(Window.unboundedPreceding, 0)
    mean = col("total") / col("n_ratings")
    is_consecutive_month = lag("month_start").over(item_window) == add_months(
        "month_start", -1
    )
    return monthly.select(
        "item_id",
        "month_start",
        "n_ratings",
        mean.alias("mean_rating"),
        F.sum("n_ratings").over(cumulative_window).alias("running_count"),
        (
            F.sum("total").over(cumulative_window)
            / F.sum("n_ratings").over(cumulative_window)
        ).alias("running_mean"),
        when(is_consecutive_month, lag(mean).over(item_window)).alias("previous_mean"),
    )


def compute_user_cohorts(ratings: DataFrame) -> DataFrame:
    """Compute monthly retention and rating statistics for user cohorts, by first rating month."""
    monthly = _aggregate_by_period(
        ratings, "user_id", period_start("month").alias("month")
    )
    first_month = F.min("month").over(Window.partitionBy("user_id"))
    months_since = (
        (year("month") - year("cohort_month")) * 12
        + month("month")
        - month("cohort_month")
    )
    cohorts = (
        monthly.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("n_users"),
            F.sum("n_ratings").alias("n_ratings"),
            (F.sum("total") / F.sum("n_ratings")).alias("mean_rating"),
        )
    )
    cohort_size = F.max("n_users").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("active_share", col("n_users") / cohort_size)


def _aggregate_by_period(ratings: DataFrame, key: str, period: Column) -> DataFrame:
    return (
        filter_dated_ratings(ratings)
        .groupBy(key, period)
        .agg(F.count("*").alias("n_ratings"), F.sum("rating").alias("total"))
    )
