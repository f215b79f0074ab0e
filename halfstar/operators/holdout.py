"""Temporal train/test split that holds out each user's latest ratings."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, lit, struct

from halfstar.operators.cleaning import PAIR_KEY
from halfstar.operators.ranking import with_running_totals
from halfstar.operators.skew import count_by
from halfstar.sources.scratch import materialize

DEFAULT_HOLDOUT_FRACTION = Fraction(1, 5)


def hold_out_latest(
    ratings: DataFrame, fraction: Fraction = DEFAULT_HOLDOUT_FRACTION
) -> DataFrame:
    """Keep the latest rating per pair and flag each user's latest `fraction` as `is_held_out`.

    The holdout size is rounded down, so every user keeps a training rating. Null timestamps sort as
    oldest. On ties, the higher rating (per pair) or larger item id (per user) counts as later.
    """
    if not 0 <= fraction < 1:
        raise ValueError(
            f"the held-out share must be at least 0 and below 1, not {fraction}"
        )
    latest = ratings.groupBy(*PAIR_KEY).agg(
        F.max(struct("rated_at", "rating")).alias("latest")
    )
    deduplicated = materialize(latest.select(*PAIR_KEY, "latest.*"))
    newest_first = [desc_nulls_last("rated_at"), desc("item_id")]
    ranked = with_running_totals(
        deduplicated, ["user_id"], newest_first, recency=lit(1)
    )
    is_held_out = (
        col("recency") * fraction.denominator <= col("n_items") * fraction.numerator
    )
    with_counts = count_by(deduplicated, "user_id", "n_items").attach_to(ranked)
    return with_counts.select(*PAIR_KEY, "rating", is_held_out.alias("is_held_out"))
