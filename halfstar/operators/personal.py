"""Recommendations for a single user, such as the owner of a personal rating sheet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, isnotnull, lit, when

from halfstar.functions.numeric import order_by_score_desc
from halfstar.operators.baseline import BaselineModel
from halfstar.operators.cleaning import RATING_COLUMNS
from halfstar.operators.predictors import Predictor, predict_baseline
from halfstar.operators.ranking import with_running_totals, top_per_group, top_rows
from halfstar.operators.reshape import explode_cases
from halfstar.operators.statistics import rating_metrics

# Minimum number of rated items a sheet needs for meaningful recommendations.
MIN_RATED_ITEMS = 20


def append_ratings(ratings: DataFrame, personal_ratings: DataFrame) -> DataFrame:
    """Union both sets of ratings without deduplicating, so personal ratings affect every mean."""
    return ratings.select(*RATING_COLUMNS).unionByName(
        personal_ratings.select(*RATING_COLUMNS)
    )


def summarize_sheet(sheet: DataFrame, min_items: int = MIN_RATED_ITEMS) -> DataFrame:
    """Summarize a parsed sheet in one row: size, rating stats and whether it meets `min_items`."""
    count, *other_metrics = rating_metrics()
    profile = sheet.agg(
        F.count("*").alias("n_lines"),
        count,
        count_distinct(when(isnotnull("rating"), col("item_id"))).alias("n_items"),
        *other_metrics,
    )
    return profile.withColumn("has_enough", col("n_items") >= min_items)


def rated_items(ratings: DataFrame, user_id: int) -> DataFrame:
    """Return the distinct items that a user has rated."""
    return ratings.where(_is_user(user_id)).select("item_id").distinct()


def distinct_items(ratings: DataFrame) -> DataFrame:
    """Return the items with at least one rating. Only these can be recommended."""
    return ratings.select("item_id").distinct()


def unrated_pairs(ratings: DataFrame, user_id: int) -> DataFrame:
    """Pair the user with each item that only other users have rated."""
    # The id is an aggregate because Spark would turn a later join on a literal into a cross join.
    items = ratings.groupBy("item_id").agg(
        bool_or(_is_user(user_id)).alias("is_rated"),
        F.max(lit(user_id).cast("bigint")).alias("user_id"),
    )
    return items.where(~col("is_rated")).select("user_id", "item_id")


def top_predictions(predictions: DataFrame, n: int) -> DataFrame:
    """Return the top `n` predictions with `rank`, breaking ties by lowest item id, then user id."""
    ranked = top_rows(predictions, [*order_by_score_desc("prediction"), "user_id"], n)
    return ranked.select("user_id", "rank", "item_id", "prediction")


def recommend(
    ratings: DataFrame,
    user_id: int,
    n: int = 5,
    predictor: Predictor = predict_baseline,
) -> DataFrame:
    """Return a user's top `n` unrated items as scored by `predictor`."""
    return top_predictions(predictor(ratings, unrated_pairs(ratings, user_id)), n)


def recommend_for_user(
    model: BaselineModel, ratings: DataFrame, user_id: int, n: int = 5
) -> DataFrame:
    """Return a user's top `n` items with and without the popularity penalty, from one model."""
    predictions = model.predictions
    scores = {
        "baseline": {"prediction": predictions.baseline},
        "popularity": {"prediction": predictions.penalized()},
    }
    scored = _get_candidate_items(model, ratings, user_id).select(
        "item_id", explode_cases("predictor", scores)
    )
    ranked = top_per_group(scored, ["predictor"], order_by_score_desc("prediction"), n)
    return ranked.select("predictor", "rank", "item_id", "prediction")


def rank_unrated(model: BaselineModel, ratings: DataFrame, user_id: int) -> DataFrame:
    """Rank all of a user's unrated items by baseline prediction."""
    scored = _get_candidate_items(model, ratings, user_id).select(
        "item_id", model.predictions.baseline.alias("prediction")
    )
    ranked = with_running_totals(
        scored, [], order_by_score_desc("prediction"), rank=lit(1)
    )
    return ranked.select("item_id", "rank", "prediction")


def _get_candidate_items(
    model: BaselineModel, ratings: DataFrame, user_id: int
) -> DataFrame:
    """Return statistics for a user's unrated items, with `user_mean`; empty for an unknown user."""
    user_mean = model.users.rows.where(_is_user(user_id)).select("user_mean").scalar()
    unrated = model.items.rows.join(
        rated_items(ratings, user_id), "item_id", "left_anti"
    )
    return unrated.withColumn("user_mean", user_mean).where(isnotnull("user_mean"))


def _is_user(user_id: int) -> Column:
    return col("user_id") == user_id
