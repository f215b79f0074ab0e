"""Cross-validation and backtesting without refitting the model for each split."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec

from halfstar.functions.numeric import double
from halfstar.functions.predictors import Predictions
from halfstar.functions.scale import FIVE_STAR_SCALE, RatingScale
from halfstar.operators.cleaning import RATING_COLUMNS
from halfstar.operators.evaluation import abs_error, predictor_errors
from halfstar.operators.skew import Lookup
from halfstar.operators.trends import filter_dated_ratings, period_start


def cross_validate(
    ratings: DataFrame, n_folds: int = 5, scale: RatingScale = FIVE_STAR_SCALE
) -> DataFrame:
    """Compute each built-in predictor's error on each fold, when fitted on the other folds.

    A pair's fold is the sum of its ids modulo `n_folds`. All folds are fitted together: each user
    and item has one set of columns per fold, so the ratings are scanned three times in total.
    """
    folds = range(n_folds)
    rating = col("rating")
    # Apply the modulo to each id first so the sum cannot overflow.
    fold_id = (pmod("user_id", lit(n_folds)) + pmod("item_id", lit(n_folds))) % n_folds
    fold_ratings = ratings.select(*RATING_COLUMNS, fold_id.cast("int").alias("fold"))

    def exclude_fold(fold: int, value: Column) -> Column:
        return when(col("fold") != fold, value)

    user_means = [
        avg(exclude_fold(fold, rating)).alias(f"user_mean_{fold}") for fold in folds
    ]
    users = Lookup.build(
        fold_ratings.groupBy("user_id").agg(count("*").alias("n"), *user_means),
        ["user_id"],
        "n",
    )
    fold_ratings = users.attach_to(fold_ratings).drop("n")

    item_aggs, global_aggs = [], {}
    for fold in folds:
        deviation = scale.deviation(rating, col(f"user_mean_{fold}"))
        item_aggs += [
            F.sum(exclude_fold(fold, lit(1))).alias(f"item_count_{fold}"),
            F.sum(exclude_fold(fold, rating)).alias(f"item_sum_{fold}"),
            avg(exclude_fold(fold, deviation)).alias(f"item_deviation_{fold}"),
        ]
        global_aggs |= {
            f"global_mean_{fold}": F.sum(f"item_sum_{fold}")
            / F.sum(f"item_count_{fold}"),
            f"min_count_{fold}": F.min(f"item_count_{fold}"),
            f"max_count_{fold}": F.max(f"item_count_{fold}"),
        }
    items = Lookup.build(
        fold_ratings.groupBy("item_id").agg(count("*").alias("n"), *item_aggs),
        ["item_id"],
        "n",
        **global_aggs,
    )

    statistics = {
        name: _select_by_fold(col(f"{name}_{fold}") for fold in folds)
        for name in ("user_mean", "item_count", "item_sum", "item_deviation")
    }
    constants = {
        name: _select_by_fold(double(items.totals[f"{name}_{fold}"]) for fold in folds)
        for name in ("global_mean", "min_count", "max_count")
    }
    scored = (
        items.attach_to(fold_ratings)
        .withColumns(statistics)
        .withColumn("item_mean", col("item_sum") / col("item_count"))
    )
    predictions = Predictions(**constants, scale=scale).by_name()
    return predictor_errors(scored, predictions, by=["fold"]).where(col("n_scored") > 0)


def _select_by_fold(values: Iterable[Column]) -> Column:
    return coalesce(
        *(when(col("fold") == fold, value) for fold, value in enumerate(values))
    )


def backtest(
    ratings: DataFrame, period: str = "quarter", scale: RatingScale = FIVE_STAR_SCALE
) -> DataFrame:
    """Compute the baseline's error in each calendar period, when fitted on all earlier ratings.

    A rating's deviation changes only in periods in which the same user rates again. Only those
    deltas are computed, and their cumulative sums give the model for every period.
    """
    dated_ratings = filter_dated_ratings(ratings).select(
        *RATING_COLUMNS, period_start(period).alias("start")
    )
    users = _build_user_history(dated_ratings)
    items = _build_item_history(dated_ratings, users, scale)
    global_means = (
        users.rows.groupBy("start")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        .select("start", _running_mean(_prior_periods_window()).alias("global_mean"))
    )
    scored = users.select("user_mean").attach_to(dated_ratings)
    scored = items.select("item_deviation").attach_to(scored)
    # `global_means` has only one row per period, so it is safe to broadcast.
    scored = scored.join(broadcast(global_means), "start")
    baseline = Predictions(
        col("global_mean"), double(None), double(None), scale
    ).baseline
    global_error = when(isnotnull("user_mean"), abs_error(col("global_mean")))
    return scored.groupBy(col("start").alias(f"{period}_start")).agg(
        count("*").alias("n_rows"),
        count("user_mean").alias("n_scored"),
        avg(abs_error(baseline)).alias("baseline_mae"),
        avg(global_error).alias("global_mae"),
    )


def _build_user_history(ratings: DataFrame) -> Lookup:
    """Compute each user's mean before (`user_mean`) and after (`mean_after`) each active period."""
    prior_window = _prior_periods_window("user_id")
    cumulative_window = prior_window.rowsBetween(Window.unboundedPreceding, 0)
    history = (
        ratings.groupBy("user_id", "start")
        .agg(count("*").alias("n"), F.sum("rating").alias("total"))
        .withColumns(
            {
                "user_mean": _running_mean(prior_window),
                "mean_after": _running_mean(cumulative_window),
            }
        )
    )
    # Updates to the user's mean from this period on; the number of periods bounds the array size.
    mean_updates = collect_list(struct("start", "user_mean", "mean_after")).over(
        prior_window.rowsBetween(0, Window.unboundedFollowing)
    )
    return Lookup.build(
        history.withColumn("steps", mean_updates), ["user_id", "start"], "n"
    )


def _build_item_history(
    ratings: DataFrame, users: Lookup, scale: RatingScale
) -> Lookup:
    """Compute `item_deviation` as of the start of each period in which the item is rated."""
    mean_updates = (
        users.select("steps")
        .attach_to(ratings)
        .select("item_id", "rating", col("start").alias("given"), inline("steps"))
    )
    is_new = col("given") == col("start")
    previous_deviation = when(is_new, 0.0).otherwise(
        scale.deviation(col("rating"), col("user_mean"))
    )
    delta = scale.deviation(col("rating"), col("mean_after")) - previous_deviation
    history = (
        mean_updates.groupBy("item_id", "start")
        .agg(count_if(is_new).alias("n"), F.sum(delta).alias("total"))
        .withColumn("item_deviation", _running_mean(_prior_periods_window("item_id")))
    )
    return Lookup.build(history.where(col("n") > 0), ["item_id", "start"], "n")


def _prior_periods_window(*keys: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _running_mean(window: WindowSpec) -> Column:
    return F.sum("total").over(window) / F.sum("n").over(window)
