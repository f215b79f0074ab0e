"""Compare approximate results with exact values."""

import numpy as np
import pytest

from halfstar.operators import bootstrap, sketches
from halfstar.operators.lookalikes import find_lookalike_users
from halfstar.plans import estimates, inputs
from halfstar.plans.inputs_sql import SCORED, TEST, TRAIN
from halfstar.sources.store import TableStore
from tests.compare import to_sorted_rows, run_sql
from tests.samples import write_tables


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_user_counts_within_tolerance(estimated, data_dir, keys, condition="true"):
    joined = run_sql(
        f"""WITH {TRAIN}, spans AS (
            SELECT *, unnest([year(rated_at) || '-Q' || quarter(rated_at), 'all']) AS time_span
            FROM train WHERE rated_at IS NOT NULL
        ), exact AS (
            SELECT {keys}, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
            FROM spans WHERE {condition} GROUP BY ALL
        )
        FROM exact FULL JOIN estimated USING ({keys}, n_ratings)""",
        data_dir,
        estimated=estimated.toArrow(),
    ).to_pandas()
    assert len(joined) > 50
    assert (
        abs(joined.approx_users - joined.n_users)
        <= np.maximum(2, 0.05 * joined.n_users)
    ).all()


def test_distinct_raters_for_any_set_of_quarters(spark, data_dir, tmp_path):
    estimated = estimates.approx_distinct_raters(spark, data_dir, str(tmp_path))
    assert_user_counts_within_tolerance(estimated, data_dir, "item_id, time_span")
    quarters = ("2023-Q4", "2024-Q2")
    merged = sketches.estimate_distinct_raters(
        TableStore(spark, str(tmp_path)).read("sketches"), quarters
    )
    assert_user_counts_within_tolerance(
        merged, data_dir, "item_id", f"time_span IN {quarters}"
    )


def test_error_quantiles_are_within_rank_tolerance(spark, data_dir):
    errors = run_sql(
        f"WITH {TRAIN}, {TEST}, {SCORED} FROM scored", data_dir
    ).to_pandas()
    quantiles = estimates.approx_error_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 15
    for row in quantiles:
        predictor_errors = errors.error[errors.predictor == row.predictor]
        assert row.n_scored == len(predictor_errors)
        assert 100 * (predictor_errors < row.abs_error - 1e-9).mean() <= row.pct + 0.1
        assert 100 * (predictor_errors <= row.abs_error + 1e-9).mean() >= row.pct - 0.1


def assert_frequent_items_found(ratings):
    counts = dict(ratings.groupBy("item_id").count().collect())
    total = sum(counts.values())
    actual = {row.item_id: row for row in sketches.frequent_items(ratings).collect()}
    assert actual.keys() >= {
        item for item, count in counts.items() if count >= 0.002 * total
    }
    for item, row in actual.items():
        assert row.n_total == total and counts[item] >= 0.001 * total
        assert abs(row.approx_count - counts[item]) <= 0.001 * total


def test_frequent_items_with_empty_partitions(spark, data_dir, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_frequent_items_found(inputs.history(spark, data_dir))


def test_early_frequent_items_are_not_evicted_by_many_rare_items(spark):
    item_expr = (
        "CASE WHEN id < 2000 THEN id % 10 WHEN id < 2990 THEN 10 + id % 10 ELSE id END"
    )
    assert_frequent_items_found(
        spark.range(100_000, numPartitions=3).selectExpr(f"{item_expr} item_id")
    )


def assert_interval_matches_reference_bootstrap(spark, data_dir):
    users = run_sql(
        f"""WITH {TRAIN}, {TEST}, {SCORED}
        SELECT sum(pair_rows * error) AS error, sum(pair_rows)::DOUBLE AS weight
        FROM scored WHERE predictor = 'baseline' GROUP BY user_id""",
        data_dir,
    ).to_pandas()
    resample_counts = np.random.default_rng(5).multinomial(
        len(users), [1 / len(users)] * len(users), 4000
    )
    low, high = np.percentile(
        (resample_counts @ users.error) / (resample_counts @ users.weight), [2.5, 97.5]
    )

    row = estimates.bootstrap_mae_interval(spark, data_dir).first()
    assert row.n_users == len(users)
    assert row.mae == pytest.approx(users.error.sum() / users.weight.sum())
    assert (row.mae_low, row.mae_high) == pytest.approx(
        (low, high), abs=(high - low) / 5
    )


def test_interval_matches_user_level_bootstrap(spark, data_dir):
    assert_interval_matches_reference_bootstrap(spark, data_dir)


def test_interval_with_multiple_user_blocks(spark, tmp_path):
    ratings = (
        np.random.default_rng(4)
        .integers(1, 6, (3 * bootstrap.USERS_PER_BLOCK, 2))
        .tolist()
    )
    train, test = (
        [(user, k, user_ratings[k]) for user, user_ratings in enumerate(ratings)]
        for k in (0, 1)
    )
    data_dir = write_tables(tmp_path, ratings=train, test_ratings=test + test[:1] * 9)
    assert_interval_matches_reference_bootstrap(spark, data_dir)


def test_interval_is_independent_of_partitioning(spark, medium_dir, settings):
    expected = estimates.bootstrap_mae_interval(spark, medium_dir).first()
    settings("spark.sql.shuffle.partitions", "7")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    model = inputs.fit_baseline_on_history(spark, medium_dir)
    test = inputs.held_out(spark, medium_dir)
    assert bootstrap.mae_interval(model, test.repartition(5)).first() == expected


def test_estimates_on_empty_input(spark, empty_dir):
    assert to_sorted_rows(estimates.bootstrap_mae_interval(spark, empty_dir)) == [
        (0, None, None, None)
    ]
    assert estimates.approx_popular_items(spark, empty_dir).collect() == []
    assert estimates.approx_error_quantiles(spark, empty_dir).collect() == []
