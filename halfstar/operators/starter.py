"""Greedy maximum coverage: select a few items so that the most users have rated at least one."""

from collections.abc import Iterator
from itertools import accumulate, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    bit_get,
    bit_or,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    lit,
)

from halfstar.operators.cleaning import PAIR_KEY
from halfstar.operators.skew import Lookup, count_by
from halfstar.sources.scratch import materialize

# The top candidates of each pass must fit in a 64-bit mask.
SHORTLIST_SIZE = 63

_SCHEMA = (
    "rank int, item_id bigint, n_users bigint, n_new_users bigint, reached_share double"
)


def select_max_coverage_items(
    ratings: DataFrame, catalog: DataFrame, n: int = 20
) -> DataFrame:
    """Greedily select up to `n` rated `catalog` items, each rated by the most uncovered users.

    Ties are broken by lowest item ID. Returns `rank`, `item_id`, `n_users` (the item's raters),
    `n_new_users` (newly covered users) and `reached_share` (cumulative share of all users covered).
    """
    user_lookup = count_by(ratings, "user_id", "n_ratings")
    catalog_lookup = count_by(ratings, "item_id", "n_ratings").with_rows(
        catalog.select("item_id")
    )
    pairs = materialize(
        catalog_lookup.attach_to(ratings.select(*PAIR_KEY), "left_semi").distinct()
    )
    picks = list(islice(_greedy_picks(pairs, user_lookup), n))
    cumulative_covered = accumulate(n_new for _, _, n_new in picks)
    rows = [
        (rank, *pick, n_covered / user_lookup.totals["n_keys"])
        for rank, (pick, n_covered) in enumerate(zip(picks, cumulative_covered), 1)
    ]
    return materialize(ratings.sparkSession.createDataFrame(rows, _SCHEMA).coalesce(1))


def _greedy_picks(
    pairs: DataFrame, user_lookup: Lookup
) -> Iterator[tuple[int, int, int]]:
    """Yield `(item_id, n_users, n_new_users)` greedily, selecting many items per pass over `pairs`.

    Each pass reduces every uncovered user to a bitmask of the shortlisted items they rated.
    Marginal gains never increase, so items can be selected from the bitmasks alone while the best
    candidate still outranks the last computed gain of the best item outside the shortlist.
    """
    selected_ids = []
    while True:
        covered_users = (
            pairs.where(col("item_id").isin(selected_ids)).select("user_id").distinct()
        )
        covered_lookup = user_lookup.with_rows(
            covered_users.withColumn("is_reached", lit(True))
        )
        flagged_pairs = covered_lookup.attach_to(
            pairs.where(~col("item_id").isin(selected_ids)), "left"
        )
        top_items = (
            flagged_pairs.groupBy("item_id")
            .agg(
                count("*").alias("n_users"),
                count_if(isnull("is_reached")).alias("gain"),
            )
            .orderBy(desc("gain"), "item_id")
            .take(SHORTLIST_SIZE + 1)
        )
        if not top_items:
            return
        candidates, next_best = (
            dict(enumerate(top_items[:SHORTLIST_SIZE])),
            top_items[SHORTLIST_SIZE:],
        )
        uncovered_pairs = flagged_pairs.where(isnull("is_reached"))
        mask_counts = _count_masks(
            uncovered_pairs, [row.item_id for row in candidates.values()]
        )
        while candidates:
            exploded_masks = mask_counts.withColumn(
                "place", explode(lit(list(candidates)))
            )
            gains = dict(
                exploded_masks.where(_is_bit_set(col("place")))
                .groupBy("place")
                .sum("count")
                .collect()
            )
            sort_keys = {
                i: (-gains.get(i, 0), row.item_id) for i, row in candidates.items()
            }
            best_index = min(sort_keys, key=sort_keys.get)
            if any(
                (-row.gain, row.item_id) < sort_keys[best_index] for row in next_best
            ):
                break
            best = candidates.pop(best_index)
            selected_ids.append(best.item_id)
            yield best.item_id, best.n_users, gains.get(best_index, 0)
            mask_counts = mask_counts.where(~_is_bit_set(lit(best_index)))


def _count_masks(pairs: DataFrame, item_ids: list[int]) -> DataFrame:
    """Return the user `count` per `mask`, where bit `i` is set if the user rated `item_ids[i]`."""
    bit_index = array_position(lit(item_ids), col("item_id")).cast("int") - 1
    user_bits = pairs.where(col("item_id").isin(item_ids)).select(
        "user_id", bit_index.alias("place")
    )
    user_masks = user_bits.groupBy("user_id").agg(
        bit_or(expr("shiftleft(1L, place)")).alias("mask")
    )
    return materialize(user_masks.groupBy("mask").count())


def _is_bit_set(bit_index: Column) -> Column:
    return bit_get("mask", bit_index) == 1
