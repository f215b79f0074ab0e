"""Maintain the current rating for each user-item pair from a change feed.

The table stores the latest record per pair. A withdrawal is kept as a tombstone (a row with a null
rating), so a late-arriving older event cannot restore the rating. The latest record wins regardless
of arrival order, so events can be replayed, split across batches or applied out of order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from halfstar.functions.scale import FIVE_STAR_SCALE, RatingScale
from halfstar.operators.cleaning import PAIR_KEY, has_ids
from halfstar.operators.skew import sized
from halfstar.sources.scratch import materialize
from halfstar.sources.store import Transaction, Snapshot

DECISIONS_TABLE = "decisions"
QUARANTINE_TABLE = "quarantine"

# Records are compared by these columns in order. Nulls sort first, so a record without a timestamp
# is the oldest, and on a tie an event supersedes a historical row, which has no event id.
_PRECEDENCE_COLUMNS = ["rated_at", "event_id", "rating"]


def rejection_reason(scale: RatingScale = FIVE_STAR_SCALE) -> Column:
    """Return the reason an event fails validation, or null if it is valid."""
    kind = col("kind")
    return (
        when(~has_ids(), "missing_id")
        .when(kind == "withdraw", None)
        .when(~kind.eqNullSafe("rate"), "unknown_kind")
        .when(scale.contains(col("rating")), None)
        .otherwise("bad_rating")
    )


def get_latest_events(
    events: DataFrame, scale: RatingScale = FIVE_STAR_SCALE
) -> DataFrame:
    """Return the latest valid event for each pair. Withdrawals have a null rating."""
    rating = when(col("kind") == "rate", col("rating"))
    return _keep_latest_per_pair(
        events.where(rejection_reason(scale).isNull()).withColumn("rating", rating)
    )


def filter_superseding_records(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the `updates` that are new or supersede an `existing` row, attached as `previous`.

    The existing rows are filtered with a semi join first. Unlike the outer join, it can broadcast a
    small batch of updates, so the table is scanned but not shuffled. `updates` is read twice and
    should be materialized as well.
    """
    matched = existing.join(
        sized(updates.select(*PAIR_KEY), updates.count()), PAIR_KEY, "left_semi"
    )
    previous = matched.select(*PAIR_KEY, struct(*_PRECEDENCE_COLUMNS).alias("previous"))
    return updates.join(previous, PAIR_KEY, "left").where(
        isnull("previous") | (struct(*_PRECEDENCE_COLUMNS) > col("previous"))
    )


def load_history(txn: Transaction, ratings: DataFrame) -> None:
    """Initialize the table from the timestamped rating history."""
    txn.replace(
        DECISIONS_TABLE,
        _keep_latest_per_pair(ratings.withColumn("event_id", lit(None).cast("bigint"))),
    )


def apply_events(
    txn: Transaction, events: DataFrame, scale: RatingScale = FIVE_STAR_SCALE
) -> None:
    """Upsert ratings and withdrawals, writing only the pairs that change.

    Invalid events go to the quarantine table with their `reason`.
    """
    rejected = events.withColumn("reason", rejection_reason(scale)).where(
        isnotnull("reason")
    )
    changes = filter_superseding_records(
        materialize(get_latest_events(events, scale)), txn.read(DECISIONS_TABLE)
    )
    txn.upsert(DECISIONS_TABLE, changes.drop("previous"), PAIR_KEY)
    txn.upsert(QUARANTINE_TABLE, rejected.distinct(), ["event_id"])


def get_current_ratings(snapshot: Snapshot) -> DataFrame:
    """Return the current ratings, excluding tombstones."""
    return (
        snapshot.read(DECISIONS_TABLE)
        .where(isnotnull("rating"))
        .select(*PAIR_KEY, "rating", "rated_at")
    )


def _keep_latest_per_pair(records: DataFrame) -> DataFrame:
    latest = records.groupBy(*PAIR_KEY).agg(
        F.max(struct(*_PRECEDENCE_COLUMNS)).alias("winner")
    )
    return latest.select(*PAIR_KEY, "winner.*")
