"""Jobs that profile the rating history by user, by item and over time."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import (
    catalog,
    cleaning,
    personal,
    popularity,
    statistics,
    trends,
)
from halfstar.plans import inputs
from halfstar.sources.tables import read_table


def rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test row's user and item IDs, the only test columns passed to predictors."""
    return inputs.load_test_pairs(spark, data_dir)


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of all ratings."""
    return statistics.global_mean(inputs.history(spark, data_dir))


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating per user."""
    return statistics.mean_by(inputs.history(spark, data_dir), "user_id")


def item_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating per item."""
    return statistics.mean_by(inputs.history(spark, data_dir), "item_id")


def mean_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and average of the user means and of the item means."""
    summary_df = statistics.mean_spread(inputs.history(spark, data_dir))
    return summary_df.select("side", "min_mean", "max_mean", "mean_of_means")


def close_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fractions of users and items with a mean within 0.5 stars of the global mean."""
    return statistics.mean_spread(inputs.history(spark, data_dir)).select(
        "side", "close_ratio"
    )


def all_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all user means, and all item means, are within 0.5 stars of the global mean."""
    return statistics.mean_spread(inputs.history(spark, data_dir)).select(
        "side", "all_close"
    )


def mean_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of user and item means in 0.25-star buckets around the global mean."""
    return statistics.mean_distribution(inputs.history(spark, data_dir))


def rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, min and max of each new user's ratings."""
    new_ratings_df = cleaning.filter_valid_ratings(
        read_table(spark, data_dir, "newcomer_ratings")
    )
    return statistics.rating_profile(new_ratings_df)


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating counts and summary statistics per user."""
    return statistics.user_profiles(inputs.history(spark, data_dir))


def item_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated item's title, rating count, mean and standard deviation."""
    profiles_df = statistics.item_profiles(inputs.history(spark, data_dir))
    return catalog.with_titles(profiles_df, inputs.movies(spark, data_dir))


def distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct items with at least one rating."""
    return personal.distinct_items(inputs.history(spark, data_dir))


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings per item."""
    return popularity.item_popularity(inputs.history(spark, data_dir))


def popularity_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max rating counts across items."""
    return popularity.popularity_bounds(inputs.history(spark, data_dir))


def item_popularity_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's popularity in the rating history and the resulting penalty."""
    return popularity.item_penalties(inputs.history(spark, data_dir))


def popularity_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text collection item's penalty in the sheet owner's recommendations."""
    penalties_df = popularity.item_penalties(
        inputs.load_collection_with_sheet(spark, data_dir)
    )
    return penalties_df.select("item_id", "n_ratings", "penalty")


def popularity_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by popularity and flag the head items that account for 80% of the ratings."""
    return popularity.long_tail(inputs.history(spark, data_dir))


def top_movies_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies per release decade, ranked by Bayesian average rating."""
    return catalog.top_by_decade(
        inputs.history(spark, data_dir), inputs.movies(spark, data_dir)
    )


def item_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's monthly rating count and mean rating."""
    return trends.compute_monthly_trend(inputs.history(spark, data_dir))


def user_cohort_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and mean rating over time for each monthly user cohort."""
    return trends.compute_user_cohorts(inputs.history(spark, data_dir))
