"""Recommendation jobs for the rating sheet's user, new users and all users."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import (
    also_liked,
    item_similarity,
    newcomers,
    personal,
    predictors,
)
from halfstar.operators.baseline import BaselineModel
from halfstar.operators.catalog import with_titles_broadcast
from halfstar.operators.top_lists import built_in_scores, top_unrated
from halfstar.plans import inputs
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import read_table
from halfstar.sources.text import extract_sheet_catalog


def user_rated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items to exclude for each new user: those rated on their sheet or previously."""
    sheets = read_table(spark, data_dir, "newcomer_ratings")
    return newcomers.get_rated_pairs(inputs.history(spark, data_dir), sheets)


def unrated_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the sheet user with every item in the dataset that they have not rated."""
    return personal.unrated_pairs(
        inputs.load_collection_with_sheet(spark, data_dir), inputs.SHEET_USER_ID
    )


def rank_unrated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all of the sheet user's unrated items by baseline prediction."""
    ratings = inputs.load_collection_with_sheet(spark, data_dir)
    return personal.rank_unrated(
        BaselineModel.fit(ratings), ratings, inputs.SHEET_USER_ID
    )


def top_predictions(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the `n` test pairs with the highest baseline predictions."""
    pairs = inputs.load_test_pairs(spark, data_dir).distinct()
    predictions = predictors.predict_baseline(inputs.history(spark, data_dir), pairs)
    return personal.top_predictions(predictions, n)


def recommend_baseline(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the sheet user's top `n` unrated items by baseline prediction."""
    return personal.recommend(
        inputs.load_collection_with_sheet(spark, data_dir), inputs.SHEET_USER_ID, n
    )


def recommend_popularity(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the sheet user's top `n` unrated items, penalizing items with few ratings."""
    ratings = inputs.load_collection_with_sheet(spark, data_dir)
    return personal.recommend(
        ratings, inputs.SHEET_USER_ID, n, predictors.predict_popularity
    )


def titled_recommendations(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the sheet user's top `n` baseline recommendations, with titles from the sheet."""
    catalog = extract_sheet_catalog(inputs.sheet(spark, data_dir))
    return with_titles_broadcast(
        materialize(recommend_baseline(spark, data_dir, n)), catalog
    )


def recommend_all_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n: int = 5
) -> DataFrame:
    """Publish a table of each user's top `n` unrated items by baseline prediction."""
    recommendations = _recommend_for_all_users(spark, data_dir, "baseline", n)
    return inputs.open_output_store(spark, output_dir).publish("lists", recommendations)


def recommend_all_users_popularity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n: int = 5
) -> DataFrame:
    """Publish each user's top `n` unrated items with titles, applying the popularity penalty."""
    recommendations = _recommend_for_all_users(
        spark, data_dir, "popularity", n, inputs.movies(spark, data_dir)
    )
    return inputs.open_output_store(spark, output_dir).publish("lists", recommendations)


def recommend_newcomers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n: int = 5
) -> DataFrame:
    """Publish baseline and popularity recommendations, with titles, for each new user.

    Results are written as a table and as one JSON record per user. The store metadata key `records`
    points to the JSON Lines directory. The `thin_sheets` table lists the sheets with too few
    ratings for reliable recommendations.
    """
    sheets = read_table(spark, data_dir, "newcomer_ratings")
    ratings = inputs.history(spark, data_dir)
    catalog = inputs.movies(spark, data_dir)
    with inputs.open_output_store(spark, output_dir).publishing() as txn:
        txn.replace(
            "lists", newcomers.recommend_for_new_users(ratings, sheets, catalog, n)
        )
        records = newcomers.collect_lists_per_user(txn.read("lists"))
        txn.export("records", records, "json", ignoreNullFields=False)
        txn.replace("thin_sheets", newcomers.thin_sheets(sheets))
    return txn.read("lists")


def item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's 20 nearest neighbors by similarity of normalized deviations."""
    return item_similarity.item_neighbors(inputs.history(spark, data_dir))


def also_liked_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules of the form "users who liked X also liked Y"."""
    return also_liked.also_liked_rules(inputs.history(spark, data_dir))


def recommend_from_liked_items(
    spark: SparkSession, data_dir: str, n: int = 5
) -> DataFrame:
    """Recommend the unrated items most similar to each user's liked items.

    Each recommendation includes the liked item that contributed most to its score.
    """
    return also_liked.recommend_from_likes(inputs.history(spark, data_dir), n)


def _recommend_for_all_users(
    spark: SparkSession,
    data_dir: str,
    predictor: str,
    n: int,
    catalog: DataFrame | None = None,
) -> DataFrame:
    ratings = inputs.history(spark, data_dir)
    model = BaselineModel.fit(ratings)
    recommendations = top_unrated(
        model, ratings, built_in_scores(model, predictor), n, catalog=catalog
    )
    return recommendations.drop("predictor")
