"""Jobs that evaluate predictors on accuracy, recommendation quality and run time."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfstar.operators import (
    durations,
    evaluation,
    list_quality,
    predictors,
    validation,
)
from halfstar.operators.baseline import BaselineModel
from halfstar.plans import inputs
from halfstar.sources.tables import read_table


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test rating with its baseline prediction, to help find the largest errors."""
    return evaluation.prediction_errors(*_load_model_and_test_set(spark, data_dir))


def mae_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAE of the global-mean predictor, the benchmark for all other predictors."""
    train_df = inputs.history(spark, data_dir)
    test_df = inputs.held_out(spark, data_dir)
    return evaluation.evaluate_global_mean(train_df, test_df)


def mae_by_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test MAE of each of the five predictors."""
    return evaluation.compare_predictors(*_load_model_and_test_set(spark, data_dir))


def custom_predictor_mae(
    spark: SparkSession, data_dir: str, **candidates: predictors.Predictor
) -> DataFrame:
    """Compute the MAE of each predictor in `candidates`, defaulting to the additive predictor."""
    train_df = inputs.history(spark, data_dir)
    test_df = inputs.held_out(spark, data_dir)
    mae_dfs = (
        evaluation.evaluate(train_df, test_df, predictor).select(
            lit(name).alias("predictor"), "*"
        )
        for name, predictor in (
            candidates or {"additive": predictors.predict_additive}
        ).items()
    )
    return reduce(DataFrame.unionByName, mae_dfs)


def prediction_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and sum of the baseline predictions on the test set."""
    train_df = inputs.history(spark, data_dir)
    pairs_df = inputs.load_test_pairs(spark, data_dir)
    return evaluation.checksum(predictors.predict_baseline(train_df, pairs_df))


def prediction_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and sum of each predictor's test predictions, for comparing runs."""
    pairs_df = inputs.load_test_pairs(spark, data_dir)
    return evaluation.predictor_checksums(
        inputs.fit_baseline_on_history(spark, data_dir), pairs_df
    )


def cross_validate_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 5-fold cross-validation of the five predictors on the rating history."""
    return validation.cross_validate(inputs.history(spark, data_dir))


def quarterly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline on each quarter, training on all earlier ratings."""
    return validation.backtest(inputs.history(spark, data_dir))


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each predictor's MAE, bucketed by user and item rating counts."""
    return evaluation.error_by_support(*_load_model_and_test_set(spark, data_dir))


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare baseline predictions with actual ratings in each prediction bucket."""
    return evaluation.calibration(*_load_model_and_test_set(spark, data_dir))


def tune_popularity_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search 12 amplitude/steepness settings of the popularity penalty, ranked by test MAE."""
    return evaluation.evaluate_penalty_grid(*_load_model_and_test_set(spark, data_dir))


def paired_predictor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each predictor with the baseline using per-user MAE differences."""
    return evaluation.paired_comparison(*_load_model_and_test_set(spark, data_dir))


def heldout_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each predictor's mean NDCG when ranking each user's test items."""
    return list_quality.compute_ndcg(*_load_model_and_test_set(spark, data_dir))


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare precision@5 and recall@5 on liked test items with a most-rated benchmark."""
    model, test_df = _load_model_and_test_set(spark, data_dir)
    return list_quality.compute_precision_recall(
        model, inputs.history(spark, data_dir), test_df
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each item's top-5 appearances with and without the popularity penalty."""
    ratings_df = inputs.history(spark, data_dir)
    return list_quality.compute_item_exposure(BaselineModel.fit(ratings_df), ratings_df)


def duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each predictor's recorded run times against the global-mean predictor's."""
    return durations.summarize_durations(read_table(spark, data_dir, "predictor_runs"))


def duration_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of the baseline's mean run time to the global-mean predictor's."""
    return durations.duration_ratio(read_table(spark, data_dir, "predictor_runs"))


def _load_model_and_test_set(
    spark: SparkSession, data_dir: str
) -> tuple[BaselineModel, DataFrame]:
    return inputs.fit_baseline_on_history(spark, data_dir), inputs.held_out(
        spark, data_dir
    )
