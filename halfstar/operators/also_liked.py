"""Association rules and recommendations based on items liked by the same users."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count_distinct,
    inline,
    sqrt,
    struct,
)

from halfstar.functions.numeric import order_by_score_desc
from halfstar.operators import kernels
from halfstar.operators.baskets import Blocks
from halfstar.operators.cleaning import PAIR_KEY, likes
from halfstar.operators.cooccurrence import both_ways, common_users
from halfstar.operators.ranking import top_per_group
from halfstar.operators.skew import Lookup, count_by
from halfstar.sources.scratch import materialize

MIN_CONFIDENCE = Fraction(1, 10)

_CANDIDATE_COLUMNS = ["item_id", "similarity"]


def also_liked_rules(
    ratings: DataFrame,
    min_support_count: int = 5,
    min_confidence: Fraction = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine association rules `item_id` -> `also_item_id` from likes, keeping those with lift > 1."""
    user_likes = materialize(likes(ratings))
    n_users = user_likes.agg(count_distinct("user_id")).scalar()
    pairs = _count_co_likes(
        user_likes, count_by(user_likes, "item_id", "n_likes"), min_support_count
    )
    n_common = col("n_common")
    n_likes = col("n_likes")
    other_likes = col("other_likes")
    # Use decimals: a product of two counts can overflow 64 bits, and doubles compare inexactly.
    observed = n_common.cast("decimal(19)") * col("n_users")
    expected = n_likes.cast("decimal(19)") * other_likes
    return (
        pairs.where(
            n_common * min_confidence.denominator >= n_likes * min_confidence.numerator
        )
        .withColumn("n_users", n_users)
        .where(observed > expected)
        .select(
            "item_id",
            col("other_id").alias("also_item_id"),
            n_common.alias("n_both"),
            (n_common / n_likes).alias("confidence"),
            (observed.cast("double") / expected.cast("double")).alias("lift"),
        )
    )


def recommend_from_likes(
    ratings: DataFrame, n: int = 5, n_neighbors: int = 20, min_common: int = 3
) -> DataFrame:
    """Recommend the top `n` unrated items per user, each with the liked item most similar to it.

    Items are compared by the cosine similarity of the sets of users who liked them. A candidate's
    score sums its similarity to each liked item that has it among its `n_neighbors` nearest.
    """
    user_likes = materialize(likes(ratings))
    like_counts = count_by(user_likes, "item_id", "n_likes")
    cosine = col("n_common") / sqrt(col("n_likes").cast("double") * col("other_likes"))
    similarities = _count_co_likes(user_likes, like_counts, min_common).select(
        col("item_id").alias("liked_id"),
        col("other_id").alias("item_id"),
        cosine.alias("similarity"),
    )
    neighbors = top_per_group(
        similarities, ["liked_id"], order_by_score_desc("similarity"), n_neighbors
    )
    neighbor_lists = neighbors.groupBy("liked_id").agg(
        collect_list(struct(*_CANDIDATE_COLUMNS)).alias("offers")
    )
    neighbor_lists = materialize(
        neighbor_lists.select("liked_id", "offers.item_id", "offers.similarity")
    )
    neighbor_lookup = like_counts.renamed(item_id="liked_id").with_rows(neighbor_lists)
    candidate_lists = neighbor_lookup.attach_to(
        user_likes.withColumnRenamed("item_id", "liked_id")
    )
    candidates = _get_top_candidates(
        candidate_lists, ratings.select(*PAIR_KEY), n, n_neighbors
    )
    return top_per_group(
        candidates, ["user_id"], order_by_score_desc("score"), n
    ).select(
        "user_id", "rank", "item_id", "score", col("liked_id").alias("because_item_id")
    )


def _get_top_candidates(
    candidate_lists: DataFrame, rated_pairs: DataFrame, n: int, n_neighbors: int
) -> DataFrame:
    """Sum the similarities in `candidate_lists` by block, keeping each user's top `n` per block.

    Candidates are partitioned by user. Hot users with too many are partitioned by user and item.
    """
    user_counts = count_by(rated_pairs, "user_id", "n_ratings")
    blocks = Blocks(
        rated_pairs.sparkSession, user_counts.totals["total_weight"] * n_neighbors
    )
    cogroup_inputs = [
        df.select("*", blocks.of("user_id")) for df in (candidate_lists, rated_pairs)
    ]
    if user_counts.totals["max_weight"] * n_neighbors > blocks.max_per_key:
        hot_users = user_counts.where(
            col("n_ratings") * n_neighbors > blocks.max_per_key
        )
        hot_candidates = (
            hot_users.attach_to(candidate_lists, "left_semi")
            .select("user_id", "liked_id", inline(arrays_zip(*_CANDIDATE_COLUMNS)))
            .select("*", blocks.of(*PAIR_KEY))
            .withColumns({name: array(name) for name in _CANDIDATE_COLUMNS})
        )
        hot_pairs = (
            hot_users.attach_to(rated_pairs, "left_semi")
            .distinct()
            .select("*", blocks.of(*PAIR_KEY))
        )
        cogroup_inputs = [
            hot_users.attach_to(by_user, "left_anti").unionByName(by_candidate)
            for by_user, by_candidate in zip(
                cogroup_inputs, (hot_candidates, hot_pairs)
            )
        ]
    candidate_groups, rated_groups = map(blocks.group, cogroup_inputs)
    return candidate_groups.cogroup(rated_groups).applyInArrow(
        lambda left, right: kernels.best_offers(left, right, n),
        "user_id bigint, item_id bigint, liked_id bigint, score double",
    )


def _count_co_likes(
    user_likes: DataFrame, like_counts: Lookup, min_common: int
) -> DataFrame:
    """Return ordered item pairs with their co-like count `n_common`, `n_likes` and `other_likes`."""
    frequent_items = like_counts.where(col("n_likes") >= min_common)
    pairs = both_ways(
        common_users(frequent_items.attach_to(user_likes, "left_semi"), min_common)
    )
    other_items = frequent_items.renamed(item_id="other_id", n_likes="other_likes")
    return other_items.attach_to(frequent_items.attach_to(pairs))
