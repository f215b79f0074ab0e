"""Ranking metrics and item exposure for recommendation lists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    log2,
    try_divide,
    when,
)

from halfstar.functions.numeric import order_by_score_desc
from halfstar.operators.baseline import BaselineModel
from halfstar.operators.cleaning import PAIR_KEY, likes
from halfstar.operators.ranking import top_per_group
from halfstar.operators.reshape import aggregate_cases, explode_cases
from halfstar.operators.skew import Lookup
from halfstar.operators.top_lists import built_in_scores, top_unrated


def compute_ndcg(
    model: BaselineModel,
    test: DataFrame,
    n: int = 5,
    predictors: Sequence[str] = ("item", "baseline", "popularity"),
) -> DataFrame:
    """Compute each predictor's mean NDCG at `n` over known users with two or more test items."""
    gains = test.groupBy(*PAIR_KEY).agg(avg("rating").alias("gain"))
    predictions = model.predictions.by_name()
    rankings = {name: {"score": predictions[name]} for name in predictors}
    rankings["ideal"] = {"score": col("gain")}
    scored = (
        model.with_statistics(gains)
        .where(isnotnull("user_mean"))
        .select(*PAIR_KEY, "gain", explode_cases("order", rankings))
    )
    ranked = top_per_group(
        scored, ["user_id", "order"], order_by_score_desc("score"), max(n, 2)
    )

    def dcg(ranking: str) -> Column:
        in_top_n = (col("order") == ranking) & (col("rank") <= n)
        return F.sum(when(in_top_n, col("gain") / log2(col("rank") + 1)))

    ndcgs = (
        try_divide(dcg(name), dcg("ideal")).alias(f"ndcg_{name}") for name in predictors
    )
    user_metrics = ranked.groupBy("user_id").agg(
        F.max("rank").alias("n_ranked"), *ndcgs
    )
    cases = {
        name: {"n_users": count("*"), "mean_ndcg": avg(f"ndcg_{name}")}
        for name in predictors
    }
    return aggregate_cases(user_metrics.where(col("n_ranked") > 1), "predictor", cases)


def compute_precision_recall(
    model: BaselineModel, train: DataFrame, test: DataFrame, n: int = 5
) -> DataFrame:
    """Compute precision and recall at `n` against the held-out likes of known users."""
    liked_pairs = likes(test)
    like_counts = liked_pairs.groupBy("user_id").agg(count("*").alias("n_likes"))
    known_users = like_counts.join(model.users.sized().rows, "user_id")
    users = Lookup.build(known_users, ["user_id"], "user_count")
    scores = built_in_scores(model, "baseline", "popularity", "most_rated")
    hits = (
        top_unrated(model, train, scores, n, users)
        .join(liked_pairs, PAIR_KEY)
        .join(users.select("n_likes").sized().rows, "user_id")
    )
    n_users = lit(users.totals["n_keys"]).cast("bigint")

    def build_metrics(predictor: str) -> dict[str, Column]:
        is_predictor = col("predictor") == predictor
        recall_sum = coalesce(F.sum(when(is_predictor, 1 / col("n_likes"))), lit(0.0))
        return {
            "n_users": n_users,
            "n_hits": count_if(is_predictor),
            f"precision_at_{n}": try_divide(count_if(is_predictor), n * n_users),
            f"recall_at_{n}": try_divide(recall_sum, n_users),
        }

    return aggregate_cases(
        hits, "predictor", {name: build_metrics(name) for name in scores}
    )


def compute_item_exposure(
    model: BaselineModel, ratings: DataFrame, n: int = 5
) -> DataFrame:
    """Count the users each item is recommended to without the penalty, with it, and under both."""
    recommendations = top_unrated(
        model, ratings, built_in_scores(model, "baseline", "popularity"), n
    )
    pair_flags = recommendations.groupBy(*PAIR_KEY).agg(
        bool_or(col("predictor") == "baseline").alias("plain"),
        bool_or(col("predictor") == "popularity").alias("penalized"),
    )
    exposure = pair_flags.groupBy("item_id").agg(
        count_if("plain").alias("baseline_lists"),
        count_if("penalized").alias("popularity_lists"),
        count_if(col("plain") & col("penalized")).alias("both_lists"),
    )
    rating_counts = model.items.rows.select(
        "item_id", col("item_count").alias("n_ratings")
    )
    return rating_counts.join(exposure, "item_id")
