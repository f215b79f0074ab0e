"""Filters for valid ratings, user-item pairs and likes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from halfstar.functions.scale import FIVE_STAR_SCALE, LIKE_THRESHOLD, RatingScale

PAIR_KEY = ["user_id", "item_id"]
RATING_COLUMNS = [*PAIR_KEY, "rating"]


def has_ids() -> Column:
    """Return a predicate that is true when both `user_id` and `item_id` are non-null."""
    return isnotnull("user_id") & isnotnull("item_id")


def filter_valid_ratings(
    df: DataFrame, scale: RatingScale = FIVE_STAR_SCALE
) -> DataFrame:
    """Keep rows with non-null ids and a rating within `scale`."""
    return df.where(has_ids() & scale.contains(col("rating")))


def select_rating_pairs(df: DataFrame) -> DataFrame:
    """Select `user_id` and `item_id` from rows where both are non-null, regardless of rating."""
    return df.where(has_ids()).select(*PAIR_KEY)


def likes(ratings: DataFrame, threshold: float = LIKE_THRESHOLD) -> DataFrame:
    """Return the distinct user-item pairs with any rating of at least `threshold`."""
    return ratings.where(col("rating") >= threshold).select(*PAIR_KEY).distinct()


def filter_rating_events(
    events: DataFrame, scale: RatingScale = FIVE_STAR_SCALE
) -> DataFrame:
    """Keep `rate` events with a valid rating. Redelivered events are not deduplicated."""
    return filter_valid_ratings(events.where(col("kind") == "rate"), scale).drop("kind")
