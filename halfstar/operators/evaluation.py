"""Evaluate predictors on held-out ratings.

The primary error metric is defined by joining predictions to test ratings on user and item. If a
pair appears k times in the test set, each of its rows therefore counts k times. These rows are
weighted by k to avoid producing the k * k joined rows.
"""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    sqrt,
    stddev_samp,
    when,
)

from halfstar.functions.numeric import EPSILON, floor_to_bucket, fast_round
from halfstar.functions.predictors import PopularityPenalty
from halfstar.operators.baseline import BaselineModel
from halfstar.operators.cleaning import PAIR_KEY, RATING_COLUMNS
from halfstar.operators.predictors import Predictor
from halfstar.operators.quality import with_pair_totals
from halfstar.operators.ranking import top_rows
from halfstar.operators.reshape import aggregate_cases
from halfstar.operators.skew import count_by
from halfstar.operators.statistics import global_mean

SUPPORT_BUCKETS = (1, 5, 20, 100)


def abs_error(prediction: Column) -> Column:
    """Return the absolute error of `prediction` against `rating`; null for unscored rows."""
    return F.abs(col("rating") - prediction)


def pair_errors(
    scored: DataFrame, predictions: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each pair's row count (`pair_rows`) and total absolute errors (`error_<name>`)."""
    errors = (
        F.sum(abs_error(expr)).alias(f"error_{name}")
        for name, expr in predictions.items()
    )
    return scored.groupBy(*by, *PAIR_KEY).agg(count("*").alias("pair_rows"), *errors)


def error_metrics(error_col: str, weighted: bool = True) -> dict[str, Column]:
    """Build the `n_scored` and `mae` aggregates from the per-pair error totals in `error_col`."""
    weight = col("pair_rows") if weighted else lit(1)
    n_scored = F.sum(when(isnotnull(error_col), weight * col("pair_rows")))
    return {
        "n_scored": coalesce(n_scored, lit(0)),
        "mae": F.sum(weight * col(error_col)) / n_scored,
    }


def predictor_errors(
    scored: DataFrame, predictions: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_scored` and `mae` per predictor. `global` needs no join, so it is unweighted."""
    cases = {
        name: error_metrics(f"error_{name}", name != "global") for name in predictions
    }
    return aggregate_cases(pair_errors(scored, predictions, by), "predictor", cases, by)


def compare_predictors(model: BaselineModel, test: DataFrame) -> DataFrame:
    """Compute the error of each built-in predictor in a single pass over `test`."""
    return predictor_errors(model.with_statistics(test), model.predictions.by_name())


def evaluate(train: DataFrame, test: DataFrame, predictor: Predictor) -> DataFrame:
    """Return one row with `n_scored` and `mae` for `predictor`, which never sees test ratings."""
    actuals = test.groupBy(*RATING_COLUMNS).agg(count("*").alias("copies"))
    predictions = predictor(train, test.select(*PAIR_KEY).distinct()).select(
        *PAIR_KEY, "prediction"
    )
    pairs = (
        actuals.join(predictions, PAIR_KEY)
        .groupBy(*PAIR_KEY)
        .agg(
            F.sum("copies").alias("pair_rows"),
            F.sum(col("copies") * abs_error(col("prediction"))).alias("error"),
        )
    )
    return pairs.agg(
        *(expr.alias(name) for name, expr in error_metrics("error").items())
    )


def evaluate_global_mean(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return one row with `n_scored` and `mae` for the global mean, counting each test row once."""
    errors = test.select(abs_error(global_mean(train).scalar()).alias("error"))
    return errors.agg(count("error").alias("n_scored"), avg("error").alias("mae"))


def prediction_errors(model: BaselineModel, test: DataFrame) -> DataFrame:
    """Return each scored test rating with its baseline prediction, absolute error and weight."""
    scored = model.score(with_pair_totals(test), model.predictions.baseline)
    error = abs_error(col("prediction")).alias("abs_error")
    return scored.select(*RATING_COLUMNS, "prediction", error, "pair_rows")


def checksum(predictions: DataFrame) -> DataFrame:
    """Return one row with the count and sum of the predictions, for comparing runs."""
    return predictions.agg(
        count("prediction").alias("n_scored"),
        F.sum("prediction").alias("prediction_sum"),
    )


def predictor_checksums(model: BaselineModel, pairs: DataFrame) -> DataFrame:
    """Compute the `checksum` of each built-in predictor in a single pass over `pairs`."""
    cases = {
        name: {"n_scored": count(expr), "prediction_sum": F.sum(expr)}
        for name, expr in model.predictions.by_name().items()
    }
    return aggregate_cases(model.with_statistics(pairs), "predictor", cases)


def error_by_support(
    model: BaselineModel, test: DataFrame, buckets: Sequence[int] = SUPPORT_BUCKETS
) -> DataFrame:
    """Compute each predictor's error, bucketed by user and item training rating counts."""

    def bucketize(count_col: str) -> Column:
        return greatest(
            lit(0), *(when(col(count_col) >= start, start) for start in buckets)
        )

    bucketed = model.with_statistics(test).withColumns(
        {"user_band": bucketize("user_count"), "item_band": bucketize("item_count")}
    )
    cases = {
        name: {"n_scored": count(expr), "mae": avg(abs_error(expr))}
        for name, expr in model.predictions.by_name().items()
    }
    return (
        aggregate_cases(bucketed, "predictor", cases, by=["user_band", "item_band"])
        .where(col("n_scored") > 0)
        .select("predictor", "user_band", "item_band", "n_scored", "mae")
    )


def calibration(
    model: BaselineModel, test: DataFrame, bucket_width: float = 0.5
) -> DataFrame:
    """Compare predicted and actual ratings for each bucket of baseline predictions."""
    error = abs_error(col("prediction"))
    return (
        model.score(test, model.predictions.baseline)
        .groupBy(floor_to_bucket(col("prediction"), bucket_width).alias("band"))
        .agg(
            count("*").alias("n_scored"),
            avg("prediction").alias("mean_prediction"),
            avg("rating").alias("mean_rating"),
            avg(error).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )


def evaluate_penalty_grid(
    model: BaselineModel,
    test: DataFrame,
    amplitudes: Sequence[float] = (0.0, 0.1, 0.2, 0.4),
    steepnesses: Sequence[float] = (3, 10, 30),
) -> DataFrame:
    """Rank a grid of popularity penalty parameters by MAE in a single pass over `test`."""
    grid = {
        str(index): PopularityPenalty(*params)
        for index, params in enumerate(product(amplitudes, steepnesses))
    }
    predictions = model.predictions
    errors = pair_errors(
        model.with_statistics(test),
        {point: predictions.penalized(penalty) for point, penalty in grid.items()},
    )
    cases = {
        point: {
            "amplitude": lit(penalty.amplitude),
            "steepness": lit(penalty.steepness),
            "mae": error_metrics(f"error_{point}")["mae"],
        }
        for point, penalty in grid.items()
    }
    results = aggregate_cases(errors, "point", cases).drop("point")
    return top_rows(
        results, [fast_round(col("mae")), "amplitude", "steepness"], len(grid)
    )


def paired_comparison(model: BaselineModel, test: DataFrame) -> DataFrame:
    """Compare each predictor's per-user MAE with the baseline's. A negative gap is better."""
    predictions = model.predictions.by_name()
    baseline_mae = avg(abs_error(predictions.pop("baseline")))
    mae_diffs = {
        name: avg(abs_error(expr)) - baseline_mae for name, expr in predictions.items()
    }
    user_diffs = (
        model.with_statistics(test)
        .where(isnotnull("user_mean"))
        .groupBy("user_id")
        .agg(*(diff.alias(f"gap_{name}") for name, diff in mae_diffs.items()))
    )

    def build_metrics(diff: Column) -> dict[str, Column]:
        return {
            "n_users": count(diff),
            "mean_gap": avg(diff),
            "std_error": stddev_samp(diff) / sqrt(count(diff)),
            "n_better": count_if(diff < -EPSILON),
        }

    cases = {name: build_metrics(col(f"gap_{name}")) for name in mae_diffs}
    return aggregate_cases(user_diffs, "predictor", cases)


def compute_cold_start_coverage(train: DataFrame, test: DataFrame) -> DataFrame:
    """Summarize `test` rows by whether their pair, user or item appears in `train`."""
    combined = test.select(*RATING_COLUMNS).unionByName(
        train.select(*PAIR_KEY), allowMissingColumns=True
    )
    pairs = (
        combined.groupBy(*PAIR_KEY)
        .agg(
            count("rating").alias("n_rows"),
            F.sum("rating").alias("total"),
            bool_or(isnull("rating")).alias("in_train"),
        )
        .where(col("n_rows") > 0)
    )
    pairs = count_by(train, "user_id", "user_count").attach_to(pairs, "left")
    pairs = count_by(train, "item_id", "item_count").attach_to(pairs, "left")
    known_user = isnotnull("user_count")
    known_item = isnotnull("item_count")
    category = (
        when(col("in_train"), "seen_pair")
        .when(known_user & known_item, "warm")
        .when(known_item, "cold_user")
        .when(known_user, "cold_item")
        .otherwise("cold_both")
    )
    categories = pairs.groupBy(category.alias("category")).agg(
        F.sum("n_rows").alias("n_rows"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("item_id").alias("n_items"),
        (F.sum("total") / F.sum("n_rows")).alias("mean_rating"),
    )
    return categories.withColumn("share", col("n_rows") / test.agg(count("*")).scalar())
