"""Tests that the number of rows grouped or sorted per task stays bounded as the input grows."""

from halfstar.operators import current, skew, statistics
from tests.compare import to_sorted_rows
from tests.costs import PlanMetrics
from tests.test_scaling import get_max_partition_fraction


def create_single_partition_ratings(spark):
    df = spark.range(12_000, numPartitions=1)
    return df.selectExpr(
        "id DIV 3 AS user_id", "id DIV 2 % 50 AS item_id", "3d AS rating"
    )


def test_small_update_does_not_shuffle_stored_records(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    stored_df = create_single_partition_ratings(spark).selectExpr(
        "*", "1 AS rated_at", "1 AS event_id"
    )
    updates_df = spark.createDataFrame([(0, 1, 5.0, 2, 2)], stored_df.schema)
    changes_df = current.filter_superseding_records(updates_df, stored_df)
    metrics = PlanMetrics()
    metrics.measure(changes_df)
    assert to_sorted_rows(changes_df.select("rating", "previous.rating")) == [(5, 3)]
    assert sum(metrics.of("shuffled_rows")) < 10


def test_user_profile_aggregation_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_ROWS_PER_TASK", 8000)
    profiles_df = statistics.user_profiles(create_single_partition_ratings(spark))
    assert to_sorted_rows(profiles_df.groupBy("n_ratings", "n_items").count()) == [
        (3, 2, 4000)
    ]
    assert get_max_partition_fraction(profiles_df) < 0.15
