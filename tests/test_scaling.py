"""Tests for the operators that distribute hot keys and large groups across tasks."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from halfstar.operators import skew, top_lists
from halfstar.operators.baseline import BaselineModel
from halfstar.operators.ranking import with_running_totals, top_per_group, top_rows
from halfstar.plans import profiles
from tests.compare import assert_job_matches_sql, to_sorted_rows


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_broadcasts(settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def no_help_from_the_planner(no_broadcasts, settings, monkeypatch):
    settings("spark.sql.adaptive.skewJoin.enabled", "false")
    settings("spark.sql.shuffle.partitions", "24")
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 100)
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)


def get_max_partition_fraction(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_item_hot_only_at_scoring_time_does_not_skew_partitions(
    spark, no_help_from_the_planner
):
    uniform_ratings = spark.range(900).selectExpr(
        "id % 300 AS user_id", "id AS item_id", "3d AS rating"
    )
    model = BaselineModel.fit(uniform_ratings)
    skewed_pairs = spark.range(9000, numPartitions=24).selectExpr(
        "id % 300 AS user_id", "if(id % 3 = 0, 7, id % 900) AS item_id"
    )
    scored = model.with_statistics(skewed_pairs).where("item_count = 1")
    assert not model.items.hot and scored.count() == 9000
    assert get_max_partition_fraction(scored) < 0.15


def test_users_with_same_mean_do_not_skew_partitions(spark, no_help_from_the_planner):
    ratings = spark.range(3000).selectExpr(
        "id AS user_id",
        "id % 8 AS item_id",
        "if(id % 2 = 0, 4, 1 + id % 400 / 100) AS rating",
    )
    model = BaselineModel.fit(ratings)
    recommendations = top_lists.top_unrated(
        model, ratings, top_lists.built_in_scores(model, "baseline"), 1
    )
    assert get_max_partition_fraction(recommendations) < 0.2
    expected = [(user, 0 if user % 8 else 1) for user in range(3000)]
    assert to_sorted_rows(recommendations.select("user_id", "item_id")) == expected


def test_running_totals_continue_across_range_partitions(ratings_of, no_broadcasts):
    rng = random.Random(3)
    rows = [
        (rng.choice([1, 1, 1, 2, 3]), item, rng.randint(1, 5)) for item in range(300)
    ]
    totals = with_running_totals(
        ratings_of(rows), ["user_id"], [desc("item_id")], sum=col("rating")
    )
    expected = []
    for user in (1, 2, 3):
        user_rows = [row for row in reversed(rows) if row[0] == user]
        expected += [
            (*row, total)
            for row, total in zip(user_rows, accumulate(row[2] for row in user_rows))
        ]
    assert to_sorted_rows(totals) == sorted(expected)


def test_top_n_avoids_single_task_sort_for_small_and_large_n(spark, no_broadcasts):
    df = spark.range(5000).selectExpr("id % 2 AS key", "id")
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_per_group(df, ["key"], ["id"], 3)
    )
    assert "TakeOrderedAndProject" in get_physical_plan(top_rows(df, [desc("id")], 3))
    expected = sorted((n % 2, n, n // 2 + 1) for n in range(3000))
    assert to_sorted_rows(top_per_group(df, ["key"], ["id"], 1500)) == expected


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, settings):
    settings("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(profiles.user_means(spark, small_dir))
    assert "GreaterThanOrEqual(rating,1.0)" in plan and "partial_avg" in plan
    assert "rated_at" not in plan


@pytest.mark.parametrize("name", ["popularity_long_tail", "recommend_baseline"])
def test_jobs_avoid_cartesian_product_without_auto_broadcast(
    spark, small_dir, no_broadcasts, name
):
    assert "CartesianProduct" not in get_physical_plan(
        assert_job_matches_sql(spark, name, small_dir)
    )
