"""The optimal linear blend of the user-mean, item-mean and baseline predictors.

Users are split into two folds by id parity. Each fold is scored with weights fitted on the other,
so a user's held-out ratings never leak into their own predictions.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from halfstar.operators.baseline import BaselineModel
from halfstar.operators.cleaning import PAIR_KEY

# Feature weights, keyed by the fold they were fitted on (`even` or `odd`).
Weights = dict[str, dict[str, float]]


def fit_weights(
    model: BaselineModel, held_out: DataFrame, reg_param: float = 1.0
) -> Weights:
    """Fit a ridge regression per fold, aggregating the 4x4 normal equations in a single pass."""
    features = _feature_columns(model)
    columns = [*features.values(), col("rating")]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    products = array(*(F.sum(columns[i] * columns[j]) for i, j in index_pairs))
    fold_sums = dict(
        _join_known_users_and_items(model, held_out)
        .groupBy(_user_fold())
        .agg(products)
        .collect()
    )

    weights = {}
    for fold in ("even", "odd"):
        moments = np.zeros((len(columns), len(columns)))
        for (i, j), value in zip(index_pairs, fold_sums.get(fold, ())):
            moments[i, j] = moments[j, i] = value
        coefficients = np.linalg.solve(
            moments[:-1, :-1] + reg_param * np.eye(len(features)), moments[:-1, -1]
        )
        weights[fold] = dict(zip(features, coefficients.tolist()))
    return weights


def blend(model: BaselineModel, pairs: DataFrame, weights: Weights) -> DataFrame:
    """Return the unclamped blended `prediction` for each distinct pair with a known user and item."""
    features = _feature_columns(model)

    def apply_weights(fold: str) -> Column:
        return sum(weights[fold][name] * value for name, value in features.items())

    prediction = when(_user_fold() == "even", apply_weights("odd")).otherwise(
        apply_weights("even")
    )
    known_pairs = _join_known_users_and_items(model, pairs.select(*PAIR_KEY).distinct())
    return known_pairs.select(*PAIR_KEY, prediction.alias("prediction"))


def _feature_columns(model: BaselineModel) -> dict[str, Column]:
    return {
        "constant": lit(1.0),
        "user": col("user_mean"),
        "item": col("item_mean"),
        "baseline": model.predictions.baseline,
    }


def _join_known_users_and_items(model: BaselineModel, df: DataFrame) -> DataFrame:
    return model.items.attach_to(model.users.attach_to(df))


def _user_fold() -> Column:
    return when(col("user_id") % 2 == 0, "even").otherwise("odd")
