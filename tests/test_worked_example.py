"""Tests against hand-computed results for ten ratings, plus edge cases for each calculation."""

import pytest
from pyspark.sql.functions import col

from halfstar.errors import DataCheckError
from halfstar.functions.scale import RatingScale
from halfstar.operators import (
    evaluation,
    personal,
    popularity,
    predictors,
    quality,
    statistics,
)
from halfstar.operators.baseline import BaselineModel
from halfstar.operators.durations import summarize_durations
from tests.compare import to_sorted_rows
from tests.samples import TEST, TRAIN, make_arrow_table


@pytest.fixture
def train(ratings_of):
    return ratings_of(TRAIN)


def test_mean_spread(train):
    assert to_sorted_rows(statistics.mean_spread(train)) == [
        ("items", 3.2, 6, 1, 5, 3.194444, 0, False),
        ("users", 3.2, 4, 1, 5, 3.166667, 0.5, False),
    ]


@pytest.mark.parametrize(("threshold", "close"), [(0.5, (0, False)), (0.6, (1, True))])
def test_mean_spread_threshold_is_exclusive(ratings_of, threshold, close):
    spread_df = statistics.mean_spread(ratings_of([(1, 10, 3), (2, 10, 4)]), threshold)
    assert to_sorted_rows(
        spread_df.where("side = 'users'").select("close_ratio", "all_close")
    ) == [close]


def test_item_statistics(train):
    assert to_sorted_rows(BaselineModel.fit(train).items.rows) == [
        (10, 3, 4.666667, 0.416667),
        (20, 2, 2.5, -0.3125),
        (30, 2, 1, -0.5),
        (40, 1, 5, 1),
        (50, 1, 5, 0),
        (60, 1, 1, 0),
    ]
    penalties_df = (
        popularity.item_penalties(train).select("n_ratings", "penalty").distinct()
    )
    assert to_sorted_rows(penalties_df) == [(1, 0.146212), (2, 0.003597), (3, 0.000025)]


@pytest.mark.parametrize(
    ("predictor", "expected"),
    [
        (predictors.predict_global, [3.2] * 7),
        (predictors.predict_user_mean, [3, 3.666667, 5, 1, 3, 3.2, 3.2]),
        (predictors.predict_item_mean, [5, 1, 2.5, 5, 3.2, 4.666667, 3.2]),
        (predictors.predict_baseline, [5, 2.333333, 3.75, 1, 3.2]),
        (predictors.predict_popularity, [4.853788, 2.329736, 3.746403, 0.853788, 3.2]),
    ],
)
def test_predictions(train, ratings_of, predictor, expected):
    expected_rows = sorted(
        (user, item, value) for (user, item, _), value in zip(TEST, expected)
    )
    assert (
        to_sorted_rows(predictor(train, ratings_of(TEST).drop("rating")))
        == expected_rows
    )


def test_prediction_error_metrics(train, ratings_of):
    assert to_sorted_rows(
        evaluation.compare_predictors(BaselineModel.fit(train), ratings_of(TEST))
    ) == [
        ("baseline", 5, 0.356667),
        ("global", 7, 1.314286),
        ("item", 7, 1.17619),
        ("popularity", 5, 0.415151),
        ("user", 7, 1.380952),
    ]


def test_duplicate_test_pairs_are_weighted_quadratically_except_for_global_mean(
    train, ratings_of
):
    test_df = ratings_of([(1, 40, 5), (1, 40, 3), (2, 30, 2)])
    assert to_sorted_rows(
        evaluation.evaluate(train, test_df, predictors.predict_baseline)
    ) == [(5, 0.866667)]
    assert to_sorted_rows(evaluation.evaluate_global_mean(train, test_df)) == [
        (3, 1.066667)
    ]


def test_supports_custom_predictor_without_label_leakage(train, ratings_of):
    def predict_by_item_id(_, pairs_df):
        assert pairs_df.columns == ["user_id", "item_id"]
        return pairs_df.withColumn("prediction", col("item_id") / 10)

    assert to_sorted_rows(
        evaluation.evaluate(train, ratings_of(TEST[:2]), predict_by_item_id)
    ) == [(2, 1)]
    assert to_sorted_rows(personal.recommend(train, 1, 2, predict_by_item_id)) == [
        (1, 1, 60, 6),
        (1, 2, 50, 5),
    ]


def test_new_user_gets_unrated_items_with_ties_broken_by_lowest_item_id(
    train, ratings_of
):
    ratings_df = personal.append_ratings(
        train, ratings_of([(944, 10, 4), (944, 30, 2)])
    )
    assert to_sorted_rows(
        personal.recommend_for_user(BaselineModel.fit(ratings_df), ratings_df, 944)
    ) == [
        ("baseline", 1, 40, 5),
        ("baseline", 2, 50, 3),
        ("baseline", 3, 60, 3),
        ("baseline", 4, 20, 2.375),
        ("popularity", 1, 40, 4.853788),
        ("popularity", 2, 50, 2.853788),
        ("popularity", 3, 60, 2.853788),
        ("popularity", 4, 20, 2.35732),
    ]


def test_unknown_user_gets_no_recommendations(train):
    assert personal.recommend(train, 944).isEmpty()


def test_popularity_penalty_can_change_ranking(ratings_of):
    ratings_df = ratings_of([(1, 10, 3), (1, 20, 3), (2, 20, 3), (3, 30, 3)])
    recommendations_df = personal.recommend_for_user(
        BaselineModel.fit(ratings_df), ratings_df, 3, n=1
    )
    assert to_sorted_rows(recommendations_df.select("predictor", "item_id")) == [
        ("baseline", 10),
        ("popularity", 20),
    ]


def test_equally_popular_items_have_zero_penalty(ratings_of):
    penalties_df = popularity.item_penalties(ratings_of([(1, 10, 5), (1, 20, 1)]))
    assert to_sorted_rows(penalties_df.select("popularity", "penalty").distinct()) == [
        (None, 0)
    ]


def test_doubling_the_scale_doubles_the_predictions(train, ratings_of):
    doubled_df = train.withColumn("rating", 2 * col("rating"))
    scored_df = predictors.predict_baseline(
        doubled_df, ratings_of(TEST), RatingScale(2, 10)
    )
    assert [row[2] for row in to_sorted_rows(scored_df)] == [10, 6.4, 4.666667, 7.5, 2]


def test_rating_scale_rejects_equal_bounds():
    with pytest.raises(ValueError, match="rating scale"):
        RatingScale(5, 5)


def test_duration_summary_uses_population_stddev(spark):
    runs = [
        (n, "global", duration)
        for n, duration in enumerate([2, 4, 4, 4, 5, 5, 7, 9, -1, None])
    ]
    summary_df = summarize_durations(
        spark.createDataFrame(make_arrow_table("predictor_runs", runs))
    )
    assert to_sorted_rows(summary_df) == [("global", 8, 2, 9, 5, 2, 1)]


def test_enforce_checks_reports_failed_checks(train):
    passing_checks_df = quality.check_unique_pairs(train)
    assert to_sorted_rows(quality.enforce_checks(passing_checks_df)) == [
        ("pairs_unique", 10, 10, True)
    ]
    with pytest.raises(
        DataCheckError, match=r": row_count \(observed 10, expected 11\)$"
    ):
        quality.enforce_checks(
            passing_checks_df.union(quality.check_row_count(train, 11))
        )
