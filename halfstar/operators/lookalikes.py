"""Find users who rated nearly the same items, such as duplicate accounts and voting rings.

Identical item sets are deduplicated first, so each distinct set is compared once. The sets are then
matched by prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): sets that overlap enough must
share two of their rarest items. Sharing a popular item therefore does not make two users a
candidate pair, and there are no false negatives.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    greatest,
    least,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from halfstar.operators.cleaning import PAIR_KEY
from halfstar.operators.pairs import estimate_pair_count, generate_tiled_pairs
from halfstar.operators.ranking import with_running_totals
from halfstar.operators.skew import Lookup, count_by
from halfstar.sources.scratch import materialize

MIN_JACCARD = Fraction(4, 5)
# Sets up to this size are common, so their blocking keys use two items instead of one.
SMALL_SET_THRESHOLD = 25


def find_lookalike_users(
    ratings: DataFrame, min_jaccard: Fraction = MIN_JACCARD, min_items: int = 10
) -> DataFrame:
    """Find user pairs with at least `min_items` items each and similarity >= `min_jaccard`."""
    user_items = materialize(ratings.select(*PAIR_KEY).distinct())
    # Two independent 64-bit digests and the size identify a set, regardless of item order.
    digests = (bit_xor(xxhash64(lit(seed), "item_id")) for seed in (1, 2))
    users = materialize(
        user_items.groupBy("user_id")
        .agg(F.count("*").alias("size"), struct(*digests).alias("digest"))
        .where(col("size") >= min_items)
    )
    sets = Lookup.build(
        users.groupBy("size", "digest").agg(
            F.min("user_id").alias("set_id"), F.count("*").alias("n_copies")
        ),
        ["size", "digest"],
        "n_copies",
        n_pairs=estimate_pair_count("n_copies"),
    )
    user_sets = sets.attach_to(users).drop("digest")

    duplicates = user_sets.where(col("n_copies") > 1)
    exact_matches = generate_tiled_pairs(
        duplicates, "set_id", "user_id", "n_copies", sets.totals["n_pairs"]
    ).select("a.user_id", "b.user_id", "a.size", lit(1.0))
    set_sizes = Lookup.build(sets.rows.select("set_id", "size"), ["set_id"], "size")
    set_items = materialize(
        set_sizes.attach_to(user_items.withColumnRenamed("user_id", "set_id"))
    )
    signatures = _build_signatures(
        _build_prefixes(set_items, set_sizes, min_jaccard), min_jaccard
    )
    candidates = set_sizes.with_rows(
        materialize(_find_candidate_pairs(signatures, min_jaccard))
    )
    similar_sets = _verify_candidates(candidates, set_items, min_jaccard)
    users_by_set = user_sets.select("set_id", "user_id")
    near_matches = (
        similar_sets.join(users_by_set.toDF("set_id", "one"), "set_id")
        .hint("rebalance")
        .join(users_by_set.toDF("other_set", "other"), "other_set")
        .select(least("one", "other"), greatest("one", "other"), "n_common", "jaccard")
    )
    return exact_matches.union(near_matches).toDF(
        "user_id", "other_user_id", "n_common", "jaccard"
    )


def _build_prefixes(
    set_items: DataFrame, set_sizes: Lookup, min_jaccard: Fraction
) -> DataFrame:
    """Return each set's prefix: enough of its rarest items to include two shared with any match.

    A set of size s shares at least `min_jaccard * s` items with a match. The two rarest of them are
    then among its `(1 - min_jaccard) * s + 2` rarest items.
    """
    rarest_first = ["frequency", "item_id"]
    with_frequency = count_by(set_items, "item_id", "frequency").attach_to(set_items)
    if set_sizes.hot:
        ranked = with_running_totals(
            with_frequency, ["set_id"], rarest_first, place=lit(1)
        )
    else:
        rank = row_number().over(Window.partitionBy("set_id").orderBy(*rarest_first))
        ranked = with_frequency.withColumn("place", rank)
    in_prefix = _meets_min_ratio(
        col("size") - col("place") + 2, col("size"), min_jaccard
    )
    return materialize(ranked.where(in_prefix).select("set_id", "size", "item_id"))


def _build_signatures(prefixes: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Build blocking keys. Matching sets share signatures with a total `worth` of at least two."""
    size = col("size")
    small_sets = prefixes.where(size <= SMALL_SET_THRESHOLD)
    pair_signatures = (
        small_sets.join(
            small_sets.withColumnRenamed("item_id", "other_id"), ["set_id", "size"]
        )
        .where(col("item_id") < col("other_id"))
        .select("set_id", size, xxhash64("item_id", "other_id"), lit(2))
    )
    may_match_large = ~_meets_min_ratio(lit(SMALL_SET_THRESHOLD), size, 1 / min_jaccard)
    may_match_on_one_item = _meets_min_ratio(lit(1), size, min_jaccard)
    item_signatures = prefixes.where(may_match_large | may_match_on_one_item).select(
        "set_id", size, xxhash64("item_id"), when(may_match_on_one_item, 2).otherwise(1)
    )
    return materialize(
        pair_signatures.union(item_signatures).toDF(
            "set_id", "size", "signature", "worth"
        )
    )


def _find_candidate_pairs(signatures: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Find pairs of similarly sized sets that share enough signatures."""
    counts = signatures.groupBy("signature").agg(F.count("*").alias("n_sets"))
    buckets = Lookup.build(
        counts.where(col("n_sets") > 1),
        ["signature"],
        "n_sets",
        n_pairs=estimate_pair_count("n_sets"),
    )
    shared = buckets.attach_to(signatures)
    min_size = least("size", "other_size")
    max_size = greatest("size", "other_size")
    return (
        generate_tiled_pairs(
            shared, "signature", "set_id", "n_sets", buckets.totals["n_pairs"]
        )
        .select("a.set_id", "a.size", "b.set_id", "b.size", "a.worth")
        .toDF("set_id", "size", "other_set", "other_size", "worth")
        .where(_meets_min_ratio(min_size, max_size, min_jaccard))
        .groupBy("set_id", "size", "other_set", "other_size")
        .agg(F.sum("worth").alias("worth"))
        .where(col("worth") >= 2)
    )


def _verify_candidates(
    candidates: Lookup, set_items: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return the candidates that meet `min_jaccard`, with the exact `n_common` and `jaccard`."""
    items = set_items.select("set_id", "item_id")
    n_common = col("n_common")
    union_size = col("size") + col("other_size") - n_common
    return (
        candidates.attach_to(items)
        .join(items.toDF("other_set", "item_id"), ["other_set", "item_id"])
        .groupBy("set_id", "size", "other_set", "other_size")
        .agg(F.count("*").alias("n_common"))
        .where(_meets_min_ratio(n_common, union_size, min_jaccard))
        .select(
            "set_id", "other_set", n_common, (n_common / union_size).alias("jaccard")
        )
    )


def _meets_min_ratio(count: Column, total: Column, min_ratio: Fraction) -> Column:
    """Check whether `count / total` is at least `min_ratio`, using exact arithmetic."""
    return count * min_ratio.denominator >= total * min_ratio.numerator
