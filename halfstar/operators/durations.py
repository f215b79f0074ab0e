"""Record and summarize predictor run times."""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    stddev_pop,
    try_divide,
    when,
)

from halfstar.functions.numeric import is_finite
from halfstar.functions.scale import FIVE_STAR_SCALE, RatingScale
from halfstar.operators import predictors
from halfstar.operators.evaluation import checksum
from halfstar.operators.statistics import global_mean
from halfstar.sources.scratch import scratch_scope


def time_predictors(
    train: DataFrame,
    pairs: DataFrame,
    repeats: int,
    scale: RatingScale = FIVE_STAR_SCALE,
) -> DataFrame:
    """Time the global, user, item and baseline predictors `repeats` times; one row per run.

    The global predictor only needs to compute the mean of `train`. For the other predictors, each
    run fits the model, scores all `pairs` and sums the predictions.
    """
    workloads = {
        "global": lambda: global_mean(train),
        "user": lambda: checksum(predictors.predict_user_mean(train, pairs)),
        "item": lambda: checksum(predictors.predict_item_mean(train, pairs)),
        "baseline": lambda: checksum(predictors.predict_baseline(train, pairs, scale)),
    }
    runs = []
    for name, workload in workloads.items():
        for _ in range(repeats):
            with scratch_scope(train.sparkSession):
                start = time.perf_counter_ns()
                workload().first()
                runs.append((name, (time.perf_counter_ns() - start) / 1000))
    return train.sparkSession.createDataFrame(
        runs, "predictor string, duration_us double"
    )


def summarize_durations(runs: DataFrame) -> DataFrame:
    """Summarize each predictor's run times, with its mean relative to the global predictor's.

    Uses the population standard deviation. Outliers are not discarded.
    """
    summary = (
        _filter_completed_runs(runs)
        .groupBy("predictor")
        .agg(
            count("*").alias("n_runs"),
            F.min("duration_us").alias("min_us"),
            F.max("duration_us").alias("max_us"),
            avg("duration_us").alias("mean_us"),
            stddev_pop("duration_us").alias("stddev_us"),
        )
    )
    reference_mean_us = (
        summary.where(col("predictor") == "global").select("mean_us").scalar()
    )
    return summary.withColumn(
        "ratio_to_global", try_divide(col("mean_us"), reference_mean_us)
    )


def duration_ratio(
    runs: DataFrame, predictor: str = "baseline", relative_to: str = "global"
) -> DataFrame:
    """Return one row with the ratio of two predictors' mean run times; null if it is undefined."""
    means = [
        avg(when(col("predictor") == name, col("duration_us")))
        for name in (predictor, relative_to)
    ]
    return _filter_completed_runs(runs).agg(try_divide(*means).alias("ratio"))


def _filter_completed_runs(runs: DataFrame) -> DataFrame:
    duration = col("duration_us")
    return runs.where(isnotnull("predictor") & is_finite(duration) & (duration >= 0))
