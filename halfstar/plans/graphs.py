"""Jobs that run iterative algorithms on the user-item graph."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import alternating, connectivity
from halfstar.plans import inputs


def fit_user_item_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and item biases, each adjusted for the other."""
    return alternating.fit_biases(inputs.history(spark, data_dir)).describe()


def reputation_weighted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item means that downweight users who often disagree with the consensus."""
    return alternating.reputation_weighted_means(inputs.history(spark, data_dir))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's connected component. Scores are not comparable across components."""
    return connectivity.find_item_components(inputs.history(spark, data_dir))


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the k-core: users and items with enough ratings among themselves for reliable means."""
    return connectivity.find_k_core(inputs.history(spark, data_dir))


def random_walk_recommendations(
    spark: SparkSession, data_dir: str, n: int = 5
) -> DataFrame:
    """Recommend items to the rating sheet's user by a random walk via users with shared likes."""
    ratings = inputs.load_collection_with_sheet(spark, data_dir)
    return alternating.random_walk(ratings, inputs.SHEET_USER_ID, n)
