"""Batch recommendations from personal rating sheets. `sheets` may contain blank or invalid rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    sort_array,
    struct,
    when,
)

from halfstar.functions.scale import FIVE_STAR_SCALE, RatingScale
from halfstar.operators.baseline import BaselineModel
from halfstar.operators.cleaning import PAIR_KEY, filter_valid_ratings
from halfstar.operators.personal import MIN_RATED_ITEMS, append_ratings
from halfstar.operators.skew import Lookup
from halfstar.operators.top_lists import built_in_scores, top_unrated

_PREDICTORS = ("baseline", "popularity")


def recommend_for_new_users(
    ratings: DataFrame,
    sheets: DataFrame,
    catalog: DataFrame,
    n: int = 5,
    scale: RatingScale = FIVE_STAR_SCALE,
) -> DataFrame:
    """Fit once and return each predictor's top `n`, with titles, for sheets with a valid rating."""
    valid_ratings = filter_valid_ratings(sheets, scale)
    combined = append_ratings(ratings, valid_ratings)
    model = BaselineModel.fit(combined, scale)
    target_users = model.users.rows.join(
        valid_ratings.select("user_id").distinct(), "user_id", "left_semi"
    )
    users = Lookup.build(target_users, ["user_id"], "user_count")
    return top_unrated(
        model, combined, built_in_scores(model, *_PREDICTORS), n, users, catalog
    )


def get_rated_pairs(
    ratings: DataFrame, sheets: DataFrame, scale: RatingScale = FIVE_STAR_SCALE
) -> DataFrame:
    """Return the distinct pairs rated in `sheets` or `ratings` by users who have a sheet."""
    existing_ratings = ratings.join(
        sheets.select("user_id").distinct(), "user_id", "left_semi"
    )
    return (
        append_ratings(existing_ratings, filter_valid_ratings(sheets, scale))
        .select(*PAIR_KEY)
        .distinct()
    )


def collect_lists_per_user(recommendations: DataFrame) -> DataFrame:
    """Return one row per user, with each predictor's recommendations as an array sorted by rank."""
    entry = struct("rank", "item_id", "title", "prediction")

    def collect_ranked(predictor: str) -> Column:
        entries = collect_list(when(col("predictor") == predictor, entry))
        return sort_array(entries).alias(predictor)

    return recommendations.groupBy("user_id").agg(*map(collect_ranked, _PREDICTORS))


def thin_sheets(
    sheets: DataFrame,
    min_items: int = MIN_RATED_ITEMS,
    scale: RatingScale = FIVE_STAR_SCALE,
) -> DataFrame:
    """Find sheets with fewer than `min_items` distinct rated items, including blank sheets."""
    rated_item = when(scale.contains(col("rating")), col("item_id"))
    counts = sheets.groupBy("user_id").agg(count_distinct(rated_item).alias("n_items"))
    return counts.where(col("n_items") < min_items)
