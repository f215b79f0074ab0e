"""Item popularity, measured by the number of ratings rather than distinct users."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from halfstar.functions.predictors import (
    DEFAULT_PENALTY,
    PopularityPenalty,
    relative_popularity,
)
from halfstar.operators.ranking import with_running_totals
from halfstar.sources.scratch import materialize_with_metrics

HEAD_SHARE = Fraction(4, 5)


def item_popularity(ratings: DataFrame) -> DataFrame:
    """Count the ratings for each rated item."""
    return ratings.groupBy("item_id").agg(F.count("*").alias("n_ratings"))


def popularity_bounds(ratings: DataFrame) -> DataFrame:
    """Return one row with the minimum and maximum rating counts across items."""
    return item_popularity(ratings).agg(
        F.min("n_ratings").alias("min_count"), F.max("n_ratings").alias("max_count")
    )


def item_penalties(
    ratings: DataFrame, penalty: PopularityPenalty = DEFAULT_PENALTY
) -> DataFrame:
    """Return each item's rating count, min-max normalized popularity and penalty."""
    bounds = (
        popularity_bounds(ratings).select(struct("min_count", "max_count")).scalar()
    )
    popularity = relative_popularity(
        col("n_ratings"), col("min_count"), col("max_count")
    )
    return (
        item_popularity(ratings)
        .withColumn("bounds", bounds)
        .select("item_id", "n_ratings", "bounds.*")
        .withColumns({"popularity": popularity, "penalty": penalty.at(popularity)})
    )


def long_tail(ratings: DataFrame, head_share: Fraction = HEAD_SHARE) -> DataFrame:
    """Rank items by descending popularity, with their cumulative share of all ratings.

    The head is the smallest set of top items that accounts for at least `head_share` of ratings.
    """
    count = col("n_ratings")
    item_counts, metrics = materialize_with_metrics(
        item_popularity(ratings), n_ratings=F.sum(count)
    )
    total = lit(metrics["n_ratings"]).cast("bigint")
    ranked = with_running_totals(
        item_counts, [], [count.desc(), "item_id"], rank=lit(1), held=count
    )
    preceding_total = col("held") - count
    return ranked.select(
        "item_id",
        "n_ratings",
        "rank",
        (col("held") / total).alias("cumulative_share"),
        (preceding_total * head_share.denominator < total * head_share.numerator).alias(
            "is_head"
        ),
    )
