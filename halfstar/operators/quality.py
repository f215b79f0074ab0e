"""Data quality checks for ratings and models, and reports on duplicates and suspicious raters.

Each check returns rows of `check_name`, `observed`, `expected` and `passed`, and does not raise on
failure. Pass the results to `enforce_checks` to abort a run when a check fails.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    format_string,
    lit,
    struct,
    when,
)

from halfstar.errors import DataCheckError
from halfstar.functions.numeric import EPSILON, is_finite, fast_round
from halfstar.functions.scale import FIVE_STAR_SCALE, RatingScale
from halfstar.operators.baseline import BaselineModel, with_user_mean
from halfstar.operators.cleaning import PAIR_KEY, has_ids
from halfstar.operators.reshape import aggregate_cases
from halfstar.operators.skew import Lookup
from halfstar.sources.scratch import materialize


def run_checks(
    rows: DataFrame, checks: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Evaluate named (observed, expected) count pairs in a single aggregation."""

    def as_count(value: Column) -> Column:
        return coalesce(value, lit(0)).cast("bigint")

    cases = {
        name: {"observed": as_count(observed), "expected": as_count(expected)}
        for name, (observed, expected) in checks.items()
    }
    results = aggregate_cases(rows, "check_name", cases)
    return results.withColumn("passed", col("observed") == col("expected"))


def enforce_checks(checks: DataFrame) -> DataFrame:
    """Return `checks` if all passed, otherwise raise a `DataCheckError` listing the failures."""
    checks = materialize(checks)
    label_cols = [
        name
        for name in checks.columns
        if name not in ("observed", "expected", "passed")
    ]
    message = format_string(
        "%s (observed %d, expected %d)",
        concat_ws(".", *label_cols),
        "observed",
        "expected",
    )
    failures = sorted(
        text for (text,) in checks.where(~col("passed")).select(message).collect()
    )
    if failures:
        raise DataCheckError(f"failed checks: {', '.join(failures)}")
    return checks


def check_row_count(rows: DataFrame, expected: int) -> DataFrame:
    """Check that a table has the expected number of rows."""
    return run_checks(rows, {"row_count": (count("*"), lit(expected))})


def check_range(rows: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Check that every value of `column` is in [`low`, `high`], within floating-point tolerance."""
    return run_checks(
        rows,
        {f"{column}_range": _build_range_check(col(column), low, high, count("*"))},
    )


def check_unique_pairs(pairs: DataFrame) -> DataFrame:
    """Check that there are no duplicate user-item pairs."""
    return run_checks(pairs, {"pairs_unique": (count_distinct(*PAIR_KEY), count("*"))})


def check_coverage(predictions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Check that there are as many predictions as pairs to score."""
    is_scored = col("scored")
    combined = predictions.select(lit(True).alias("scored")).union(
        pairs.select(lit(False))
    )
    return run_checks(
        combined, {"coverage": (count_if(is_scored), count_if(~is_scored))}
    )


def check_rating_table(
    rows: DataFrame, expected_rows: int, scale: RatingScale = FIVE_STAR_SCALE
) -> DataFrame:
    """Check the row count, ID completeness, rating range and uniqueness of a raw ratings table."""
    row_counts = rows.groupBy(*rows.columns).agg(count("*").alias("copies"))
    pair_counts = row_counts.groupBy(*PAIR_KEY).agg(
        F.sum("copies").alias("n_rows"),
        count("*").alias("n_distinct"),
        F.sum(when(scale.contains(col("rating")), col("copies"))).alias("n_on_scale"),
    )
    n_rows = F.sum("n_rows")
    n_with_ids = F.sum(when(has_ids(), col("n_rows")))
    return run_checks(
        pair_counts,
        {
            "row_count": (n_rows, lit(expected_rows)),
            "ids_present": (n_with_ids, n_rows),
            "rating_on_scale": (F.sum("n_on_scale"), n_rows),
            "pairs_unique": (count_if(has_ids()), n_with_ids),
            "rows_unique": (F.sum("n_distinct"), n_rows),
        },
    )


def check_deviation_range(
    rows: DataFrame, scale: RatingScale = FIVE_STAR_SCALE, users: Lookup | None = None
) -> DataFrame:
    """Check that the normalized deviation of every finite rating is in [-1, 1].

    Only ratings outside `scale` can fail.
    """
    ratings_with_mean = with_user_mean(_filter_finite_ratings(rows), users)
    deviation = scale.deviation(col("rating"), col("user_mean"))
    return check_range(
        ratings_with_mean.select(deviation.alias("deviation")), "deviation", -1, 1
    )


def _filter_finite_ratings(rows: DataFrame) -> DataFrame:
    return rows.where(has_ids() & is_finite(col("rating")))


def check_model_invariants(
    rows: DataFrame, pairs: DataFrame, scale: RatingScale = FIVE_STAR_SCALE
) -> DataFrame:
    """Fit a model on all finite ratings, even out-of-range ones, and check ranges and coverage."""
    model = BaselineModel.fit(_filter_finite_ratings(rows), scale)
    deviation_checks = check_deviation_range(rows, scale, model.users)
    predictions = model.predictions
    n_scored = count("user_mean")
    prediction_checks = run_checks(
        model.with_statistics(pairs),
        {
            "baseline_range": _build_range_check(
                predictions.baseline, scale.low, scale.high, n_scored
            ),
            "popularity_range": _build_range_check(
                predictions.penalized(), scale.low, scale.high, n_scored
            ),
            "coverage": (n_scored, count("*")),
        },
    )
    return deviation_checks.unionByName(prediction_checks)


def _build_range_check(
    value: Column, low: float, high: float, expected: Column
) -> tuple[Column, Column]:
    return count_if(value.between(low - EPSILON, high + EPSILON)), expected


def find_duplicate_pairs(ratings: DataFrame) -> DataFrame:
    """Return the user-item pairs rated more than once, with their earliest and latest ratings.

    Null timestamps sort first, and timestamp ties are ordered by ascending rating.
    """
    sort_key = struct("rated_at", "rating")
    return (
        _build_duplicate_pair_lookup(ratings)
        .attach_to(ratings, "left_semi")
        .groupBy(*PAIR_KEY)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("rating").alias("n_values"),
            F.min(sort_key)["rating"].alias("first_rating"),
            F.max(sort_key)["rating"].alias("last_rating"),
        )
    )


def with_pair_totals(ratings: DataFrame) -> DataFrame:
    """Add `pair_rows` and `pair_sum`: the rating count and sum for each row's user-item pair."""
    totals = {
        "pair_rows": coalesce("pair_rows", lit(1)),
        "pair_sum": coalesce("pair_sum", "rating"),
    }
    return (
        _build_duplicate_pair_lookup(ratings)
        .attach_to(ratings, "left")
        .withColumns(totals)
    )


def _build_duplicate_pair_lookup(ratings: DataFrame) -> Lookup:
    """Build a lookup of rating counts and sums for duplicate pairs only, which are usually rare."""
    totals = ratings.groupBy(*PAIR_KEY).agg(
        count("*").alias("pair_rows"), F.sum("rating").alias("pair_sum")
    )
    return Lookup.build(totals.where(col("pair_rows") > 1), PAIR_KEY, "pair_rows")


def find_suspicious_raters(
    ratings: DataFrame,
    min_compared: int = 10,
    gap_threshold: float = 1.5,
    scale: RatingScale = FIVE_STAR_SCALE,
) -> DataFrame:
    """Score and flag active users by their mean absolute deviation from other users' item means."""
    totals = ratings.groupBy("item_id").agg(
        count("*").alias("item_count"), F.sum("rating").alias("item_sum")
    )
    item_lookup = Lookup.build(totals, ["item_id"], "item_count")
    n_other_ratings = col("item_count") - col("pair_rows")
    other_users_mean = (col("item_sum") - col("pair_sum")) / n_other_ratings
    return (
        item_lookup.attach_to(with_pair_totals(ratings))
        .where(n_other_ratings > 0)
        .groupBy("user_id")
        .agg(
            count("*").alias("n_compared"),
            avg(F.abs(col("rating") - other_users_mean)).alias("mean_gap"),
            avg(col("rating").isin(scale.low, scale.high).cast("int")).alias(
                "extreme_share"
            ),
        )
        .where(col("n_compared") >= min_compared)
        .withColumn("is_suspicious", fast_round(col("mean_gap")) >= gap_threshold)
    )
