"""Data quality jobs. With `strict`, a failed check fails the run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfstar.functions.scale import FIVE_STAR_SCALE, RatingScale
from halfstar.operators import catalog, evaluation, predictors, quality, trends
from halfstar.plans import inputs
from halfstar.sources.tables import read_table


def check_ratings(
    spark: SparkSession,
    data_dir: str,
    expected_train_rows: int = inputs.EXPECTED_TRAIN_ROWS,
    expected_test_rows: int = inputs.EXPECTED_TEST_ROWS,
    strict: bool = False,
) -> DataFrame:
    """Check the row count, ids, rating range and uniqueness of the raw train and test tables."""

    def check_table(table_name: str, expected_rows: int) -> DataFrame:
        checks = quality.check_rating_table(
            read_table(spark, data_dir, table_name), expected_rows
        )
        return checks.select(lit(table_name).alias("table_name"), "*")

    train_checks = check_table("ratings", expected_train_rows)
    return _enforce_if_strict(
        train_checks.unionByName(check_table("test_ratings", expected_test_rows)),
        strict,
    )


def check_model_invariants(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check that a model fitted on the raw ratings stays in range and scores every test row."""
    raw_ratings = read_table(spark, data_dir, "ratings")
    pairs = inputs.load_test_pairs(spark, data_dir)
    return _enforce_if_strict(
        quality.check_model_invariants(raw_ratings, pairs), strict
    )


def check_row_count(
    spark: SparkSession,
    data_dir: str,
    expected_rows: int = inputs.EXPECTED_TRAIN_ROWS,
    strict: bool = False,
) -> DataFrame:
    """Check that the number of valid training ratings matches `expected_rows`."""
    return _enforce_if_strict(
        quality.check_row_count(inputs.history(spark, data_dir), expected_rows), strict
    )


def check_unique_pairs(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check that each user-item pair has at most one valid rating."""
    return _enforce_if_strict(
        quality.check_unique_pairs(inputs.history(spark, data_dir)), strict
    )


def check_deviation_range(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    scale: RatingScale = FIVE_STAR_SCALE,
) -> DataFrame:
    """Check that the normalized deviation of every finite rating is between -1 and 1."""
    raw_ratings = read_table(spark, data_dir, "ratings")
    return _enforce_if_strict(quality.check_deviation_range(raw_ratings, scale), strict)


def check_prediction_range(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    scale: RatingScale = FIVE_STAR_SCALE,
) -> DataFrame:
    """Check that all test predictions stay within the rating scale after the popularity penalty."""
    pairs = inputs.load_test_pairs(spark, data_dir)
    scored = predictors.predict_popularity(
        inputs.history(spark, data_dir, scale), pairs, scale
    )
    return _enforce_if_strict(
        quality.check_range(scored, "prediction", scale.low, scale.high), strict
    )


def check_coverage(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check that the baseline scores every test pair. It cannot score unknown users."""
    pairs = inputs.load_test_pairs(spark, data_dir)
    scored = predictors.predict_baseline(inputs.history(spark, data_dir), pairs)
    return _enforce_if_strict(quality.check_coverage(scored, pairs), strict)


def repeated_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user-item pairs rated more than once, distinguishing duplicates from changed ratings."""
    return quality.find_duplicate_pairs(inputs.history(spark, data_dir))


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of test rows with unknown users or items, and the share seen in training."""
    return evaluation.compute_cold_start_coverage(
        inputs.history(spark, data_dir), inputs.held_out(spark, data_dir)
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that have no title to display, or no ratings and so are never recommended."""
    return catalog.find_catalog_issues(
        inputs.history(spark, data_dir), inputs.movies(spark, data_dir)
    )


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies listed under multiple ids, with their combined rating statistics."""
    return catalog.find_duplicate_titles(
        inputs.history(spark, data_dir), inputs.movies(spark, data_dir)
    )


def suspicious_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each active user's deviation from other raters and flag those who skew item means."""
    return quality.find_suspicious_raters(inputs.history(spark, data_dir))


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily spikes in an item's rating count, with statistics for the previous four weeks."""
    return trends.rating_bursts(inputs.history(spark, data_dir))


def _enforce_if_strict(checks: DataFrame, strict: bool) -> DataFrame:
    return quality.enforce_checks(checks) if strict else checks
