"""Predictors: plain functions that map training ratings and user-item pairs to predictions.

Evaluation and recommendation accept any function with this signature. A predictor returns
`user_id`, `item_id` and `prediction` for each row of `pairs` that it can score. To score with
several built-in predictors, fit a single `BaselineModel` and reuse it instead.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull

from halfstar.functions.numeric import double
from halfstar.functions.predictors import DEFAULT_PENALTY, PopularityPenalty
from halfstar.functions.scale import FIVE_STAR_SCALE, RatingScale
from halfstar.operators.baseline import BaselineModel
from halfstar.operators.cleaning import PAIR_KEY
from halfstar.operators.skew import Lookup, join_lookups
from halfstar.operators.statistics import global_mean

Predictor = Callable[[DataFrame, DataFrame], DataFrame]


def predict_global(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """Predict the global mean rating for every pair."""
    return _select_predictions(pairs, global_mean(train).scalar())


def predict_user_mean(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """Predict the user's mean, or the global mean for an unknown user."""
    return _select_predictions(
        _with_mean_prediction(train, pairs, "user"), col("user_prediction")
    )


def predict_item_mean(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """Predict the item's mean, or the global mean for an unknown item."""
    return _select_predictions(
        _with_mean_prediction(train, pairs, "item"), col("item_prediction")
    )


def predict_baseline(
    train: DataFrame, pairs: DataFrame, scale: RatingScale = FIVE_STAR_SCALE
) -> DataFrame:
    """Predict the user's mean adjusted by the item's deviation. Unknown users are dropped."""
    model = BaselineModel.fit(train, scale)
    return model.score(pairs.select(*PAIR_KEY), model.predictions.baseline)


def predict_popularity(
    train: DataFrame,
    pairs: DataFrame,
    scale: RatingScale = FIVE_STAR_SCALE,
    penalty: PopularityPenalty = DEFAULT_PENALTY,
) -> DataFrame:
    """Predict the baseline minus a penalty for rarely rated items. Unknown users are dropped."""
    model = BaselineModel.fit(train, scale)
    return model.score(pairs.select(*PAIR_KEY), model.predictions.penalized(penalty))


def predict_additive(
    train: DataFrame, pairs: DataFrame, scale: RatingScale = FIVE_STAR_SCALE
) -> DataFrame:
    """Predict the user's mean plus the item's offset from the global mean, clamped to `scale`."""
    item_bias = col("item_prediction") - col("global_prediction")
    return _select_predictions(
        mean_predictions(train, pairs), scale.clamp(col("user_prediction") + item_bias)
    )


def mean_predictions(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the global, user and item mean predictions for each pair as separate columns."""
    scored = _with_mean_prediction(
        train, _with_mean_prediction(train, pairs, "user"), "item"
    )
    return scored.select(
        *PAIR_KEY, "global_prediction", "user_prediction", "item_prediction"
    )


def _with_mean_prediction(train: DataFrame, pairs: DataFrame, entity: str) -> DataFrame:
    """Add `global_prediction` and `<entity>_prediction`, where `entity` is `user` or `item`."""
    key = f"{entity}_id"
    totals = train.groupBy(key).agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )
    lookup = Lookup.build(totals, [key], "n", global_mean=F.sum("total") / F.sum("n"))
    overall_mean = double(lookup.totals["global_mean"])
    predictions = {
        "global_prediction": overall_mean,
        f"{entity}_prediction": coalesce(col("total") / col("n"), overall_mean),
    }
    return join_lookups(pairs, lookup).withColumns(predictions).drop("n", "total")


def _select_predictions(df: DataFrame, prediction: Column) -> DataFrame:
    return df.select(*PAIR_KEY, prediction.alias("prediction")).where(
        isnotnull("prediction")
    )
