"""Boundary tests for each job, with hand-computed expected results. All ratings are synthetic."""

import math
from datetime import date, datetime, timedelta

import pytest

from halfstar.errors import DataCheckError
from halfstar.plans.registry import JOBS
from tests.compare import to_sorted_rows
from tests.samples import TRAIN, write_tables

NEW_YEAR = datetime(2025, 1, 1)
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that writes input tables, runs a job and returns its sorted rows."""

    def run_job(name, options=None, **tables):
        return to_sorted_rows(
            JOBS[name](spark, write_tables(tmp_path, **tables), **options or {})
        )

    return run_job


def approx(value):
    return pytest.approx(value, abs=1e-6)


def events(*rows):
    """Build "rate" events from (user, item, rating, event time, arrival time) tuples."""
    return [
        (event_id, user, item, "rate", *rest)
        for event_id, (user, item, *rest) in enumerate(rows)
    ]


def test_backtest_trains_only_on_ratings_before_quarter_start(run):
    q2_start = datetime(2024, 4, 1)
    q1_rows = [(1, 10, 4), (1, 20, 2), (2, 30, 2), (2, 40, 2)]
    # User 2 has a mean of 2, so the prediction for item 10 is 2 + 0.5 * 3.
    # Item 99 falls back to the global mean, 2.5.
    q2_rows = [(2, 10, 5), (1, 99, 3), (9, 10, 1)]
    ratings = (
        [(*r, q2_start - ONE_MICROSECOND) for r in q1_rows]
        + [(*r, q2_start) for r in q2_rows]
        + [(1, 10, 1)]
    )
    assert run("quarterly_backtest", ratings=ratings) == [
        (date(2024, 1, 1), 4, 0, None, None),
        (date(2024, 4, 1), 3, 2, (1.5 + 0.5) / 2, (2.5 + 0.5) / 2),
    ]


def test_association_rules_enforce_support_confidence_and_lift_thresholds(run):
    users_by_item = {
        1: range(50),
        2: range(5),
        3: range(50, 101),
        4: range(50, 55),
        5: range(10, 14),
    }
    ratings = [
        (user, item, 4) for item, users in users_by_item.items() for user in users
    ]
    ratings += [(14, 5, 3.5), *((user, 6, 5) for user in range(101))]
    assert run("also_liked_rules", ratings=ratings) == [
        (1, 2, 5, 0.1, 2.02),
        (2, 1, 5, 1, 2.02),
        (4, 3, 5, 1, approx(101 / 51)),
    ]


def test_liked_item_similarities_are_summed_and_ties_use_lowest_item_id(run):
    ratings = [(user, item, 5) for user in (1, 2, 3) for item in (10, 20, 30, 40)]
    ratings += [(4, 10, 4), (4, 20, 4), (4, 40, 1), (1, 50, 5), (2, 50, 5)]
    expected = [(4, 1, 30, approx(2 * 3 / math.sqrt(4 * 3)), 10)]
    assert run("recommend_from_liked_items", ratings=ratings) == expected


def test_tied_predictions_rank_lowest_item_id_first(run):
    # Items 40 and 50 both have a mean of 5. Item 40 also ranks first by deviation.
    held_out = [(1, 40, 1), (1, 40, 3), (1, 50, 5), (2, 50, 4), (9, 10, 1), (9, 20, 5)]
    ndcg = approx((2 + 5 / math.log2(3)) / (5 + 2 / math.log2(3)))
    actual = run("heldout_ranking_quality", ratings=TRAIN, test_ratings=held_out)
    assert actual == [
        (predictor, 1, ndcg) for predictor in ("baseline", "item", "popularity")
    ]


def test_hit_rate_counts_only_top_five_items(run):
    # All item deviations are zero, so the baseline recommends items 1 to 5. Item 7 is the most rated.
    ratings = [(1, item, 3) for item in range(1, 8)] + [(2, 7, 3), (3, 99, 3)]
    held_out = [
        (3, 4, 4),
        (3, 6, 5),
        (3, 7, 4),
        (3, 7, 5),
        (3, 1, 3.5),
        (2, 1, 1),
        (9, 1, 5),
    ]
    assert run("recommendation_hit_rate", ratings=ratings, test_ratings=held_out) == [
        ("baseline", 1, 1, 0.2, approx(1 / 3)),
        ("most_rated", 1, 2, 0.4, approx(2 / 3)),
        ("popularity", 1, 2, 0.4, approx(2 / 3)),
    ]


def test_single_rating_gives_equal_user_and_item_biases(run):
    # Each bias b satisfies b = (2 - b) / (1 + 5).
    bias = 2 / 7
    assert run("fit_user_item_biases", ratings=[(1, 10, 5), (2, 20, 1)]) == [
        ("item", 10, 1, approx(bias)),
        ("item", 20, 1, approx(-bias)),
        ("user", 1, 1, approx(bias)),
        ("user", 2, 1, approx(-bias)),
    ]


def test_burst_lookback_window_is_exactly_28_days(run):
    def make_ratings(item, days_before, count, rating):
        return [(1, item, rating, NEW_YEAR - timedelta(days=days_before))] * count

    ratings = make_ratings(3, 0, 4, 5)
    for item, oldest_age_days in [(1, 29), (2, 28)]:
        ratings += make_ratings(item, 0, 5, 5) + make_ratings(
            item, oldest_age_days, 1, 1
        )
        ratings += [
            row for day in range(2, 29, 2) for row in make_ratings(item, day, 1, 2)
        ]
    assert run("rating_bursts", ratings=ratings) == [(1, NEW_YEAR.date(), 5, 5, 14, 2)]


def test_gap_of_exactly_30_minutes_continues_session(run):
    second_ts = NEW_YEAR + timedelta(minutes=30)
    third_ts = NEW_YEAR + timedelta(minutes=60) + ONE_MICROSECOND
    event_rows = events(
        (1, 10, 2, None, third_ts),
        (1, 10, 5, None, NEW_YEAR),
        (1, 10, 4, None, second_ts),
    )
    assert run("stream_rating_sessions", rating_events=event_rows) == [
        (1, NEW_YEAR, second_ts, 2, 1, 4.5),
        (1, third_ts, third_ts, 1, 1, 2),
    ]


def test_delay_of_exactly_24_hours_is_not_late(run):
    cutoff = NEW_YEAR + timedelta(hours=24)
    arrivals = [
        (4, cutoff),
        (1, cutoff + ONE_MICROSECOND),
        (3, NEW_YEAR - ONE_MICROSECOND),
    ]
    event_rows = events(
        *((1, 10, rating, NEW_YEAR, arrival) for rating, arrival in arrivals)
    )
    actual = run("stream_daily_item_ratings", rating_events=event_rows)
    assert actual == [(10, NEW_YEAR.date(), 2, 3.5, 1)]


def test_trending_items_count_distinct_users_over_seven_day_window(run):
    window_end = NEW_YEAR + timedelta(days=7) - ONE_MICROSECOND
    event_rows = events(
        (1, 10, 5, None, NEW_YEAR),
        (2, 20, 1, None, window_end),
        (2, 20, 2, None, window_end),
    )
    rankings = run("stream_trending_items", rating_events=event_rows)
    assert [(day.day, *entry) for day, *entry in rankings] == [
        *((day, 1, 10, 1, 5) for day in range(1, 8)),
        (7, 2, 20, 1, 1.5),
        *((day, 1, 20, 1, 1.5) for day in range(8, 14)),
    ]


@pytest.mark.parametrize(
    "check, ratings, pair",
    [
        ("deviation_range", [(1, 10, 1), (1, 20, 2), (1, 30, 9)], (1, 10)),
        # User 4 has a mean of 1, and the penalty pushes the prediction below that.
        ("prediction_range", TRAIN, (4, 50)),
        ("coverage", TRAIN, (9, 10)),
    ],
)
def test_check_reports_its_name_on_failure_and_passes_on_valid_input(
    spark, tmp_path, check, ratings, pair
):
    job = JOBS[f"check_{check}"]
    with pytest.raises(DataCheckError, match=check):
        job(
            spark,
            write_tables(tmp_path / "a", ratings=ratings, test_ratings=[pair]),
            strict=True,
        )
    job(
        spark,
        write_tables(tmp_path / "b", ratings=TRAIN, test_ratings=[(1, 40)]),
        strict=True,
    )
