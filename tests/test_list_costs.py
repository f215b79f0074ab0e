"""Recommendations for all users broadcast only small tables and score few items per user mean."""

from halfstar.operators import list_quality, skew, top_lists
from halfstar.operators.baseline import (
    BaselineModel,
    build_item_lookup,
    build_user_lookup,
)
from tests.compare import to_sorted_rows
from tests.costs import measured_writes


def test_hit_rates_do_not_broadcast_user_or_ranking_tables(spark, monkeypatch):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 100)
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 2000)
    ratings = spark.range(9000).selectExpr(
        "id DIV 3 AS user_id",
        "if(id % 3 < 2, id % 3, 2 + id % 50) AS item_id",
        "1 + pmod(hash(id), 41) / 10 AS rating",
    )
    held_out = ratings.selectExpr("user_id", "7L AS item_id", "5d AS rating")
    model = BaselineModel.fit(ratings)
    with measured_writes() as costs:
        costs.measure(list_quality.compute_precision_recall(model, ratings, held_out))
    assert model.items.hot
    for column in ("user_mean", "position", "n_likes", "taken"):
        assert max(costs.of("broadcast_rows", column), default=0) <= 2000


def test_shortlists_stay_small_and_complete_for_means_near_max_rating(spark):
    count_expr = "if(id = 0, 1000000, 20000 DIV id) AS item_count"
    deviation_expr = (
        "least(1, pmod(hash(id), 100003) / 9e4 * log(id + 1) / 10) AS item_deviation"
    )
    items = spark.range(20_000).selectExpr(
        "id AS item_id", count_expr, "3d AS item_mean", deviation_expr
    )
    sum_expr = "5 - pow(0.1, id / 2) / 2 AS user_sum"
    users = spark.range(26).selectExpr("id AS user_id", "1 AS user_count", sum_expr)
    model = BaselineModel(build_user_lookup(users), build_item_lookup(items))
    scores = top_lists.built_in_scores(model, "popularity")
    shortlists = top_lists.precompute_shortlists(model, scores)
    assert shortlists.count() < 3000

    empty_ratings = spark.createDataFrame([], "user_id long, item_id long")
    actual = top_lists.top_unrated(
        model, empty_ratings, scores, 16, shortlists=shortlists
    )
    scored = items.crossJoin(model.users.rows).withColumn("score", scores["popularity"])
    expected = top_lists.top_per_group(
        scored, ["user_id"], top_lists.order_by_score_desc("score"), 16
    )
    columns = ["user_id", "rank", "item_id"]
    assert to_sorted_rows(actual.select(*columns)) == to_sorted_rows(
        expected.select(*columns)
    )
