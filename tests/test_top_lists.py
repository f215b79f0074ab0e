"""Tests of top-N recommendations against brute-force scoring, and baseline property tests."""

import math
import random
from statistics import fmean

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from halfstar.operators import top_lists
from halfstar.operators.baseline import BaselineModel
from tests.compare import to_sorted_rows


def group_by_key(pairs):
    groups = {}
    for key, value in pairs:
        groups.setdefault(key, []).append(value)
    return groups


def room(offset, mean):
    return 5 - mean if offset > 0 else mean - 1 if offset < 0 else 1


def brute_force_recommendations(rows, n):
    means = {
        user: fmean(ratings)
        for user, ratings in group_by_key((u, r) for u, _, r in rows).items()
    }
    item_deviations = group_by_key(
        (i, (r - means[u]) / room(r - means[u], means[u])) for u, i, r in rows
    )
    min_count = min(map(len, item_deviations.values()))
    max_count = max(map(len, item_deviations.values()))
    rated_pairs = {(user, item) for user, item, _ in rows}

    def score(predictor, user, item):
        deviation = fmean(item_deviations[item])
        baseline = means[user] + deviation * room(deviation, means[user])
        if predictor == "baseline" or min_count == max_count:
            return baseline
        popularity = (len(item_deviations[item]) - min_count) / (max_count - min_count)
        return baseline - 0.2 / (1 + math.exp(10 * popularity - 1))

    for user in sorted(means):
        for predictor in ("baseline", "popularity"):
            scores = {
                i: score(predictor, user, i)
                for i in item_deviations
                if (user, i) not in rated_pairs
            }
            top_items = sorted(
                scores.items(), key=lambda entry: (-round(entry[1], 9), entry[0])
            )[:n]
            for rank, (item, value) in enumerate(top_items, 1):
                yield user, predictor, rank, item, pytest.approx(value, abs=1e-6)


def get_spark_recommendations(ratings_df, n):
    model = BaselineModel.fit(ratings_df)
    scores = top_lists.built_in_scores(model, "baseline", "popularity")
    return to_sorted_rows(top_lists.top_unrated(model, ratings_df, scores, n))


@pytest.mark.parametrize("n", [3, 40])
def test_top_n_is_exact_for_users_who_rated_most_or_all_items(
    ratings_of, monkeypatch, n
):
    monkeypatch.setattr(top_lists, "FIRST_DEPTH", 6)
    monkeypatch.setattr(top_lists, "DEPTH_GROWTH", 8)
    monkeypatch.setattr(top_lists, "CHEAP_OFFERS", 0)
    rng = random.Random(4)
    rows = [
        (
            rng.randrange(60),
            int(300 * rng.random() ** 3),
            rng.choice([1, 2.5, 4, 4.9, 5, 5]),
        )
        for _ in range(700)
    ]
    items = sorted({item for _, item, _ in rows})
    rows += [(100, item, 5) for item in items[:-7]] + [
        (101, item, 1) for item in items[2:]
    ]
    rows += [(102, item, 3) for item in items] + [
        (103, 0, 5),
        (104, 1, 1),
        (105, 2, 5 - 1e-12),
    ]
    assert get_spark_recommendations(ratings_of(rows), n) == list(
        brute_force_recommendations(rows, n)
    )


RATING_ROWS_STRATEGY = st.lists(
    st.tuples(
        st.integers(-2, 6), st.integers(-2, 50), st.sampled_from([1, 1.5, 3, 4.25, 5])
    ),
    min_size=1,
    max_size=120,
)


@hypothesis_settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(rows=RATING_ROWS_STRATEGY, partitions=st.integers(1, 5))
def test_top_n_matches_brute_force_for_any_ratings_and_partitioning(
    ratings_of, rows, partitions
):
    recommendations = get_spark_recommendations(
        ratings_of(rows).repartition(partitions), 5
    )
    assert recommendations == list(brute_force_recommendations(rows, 5))
    assert all(
        1 <= value <= 5
        for _, predictor, *_, value in recommendations
        if predictor == "baseline"
    )
