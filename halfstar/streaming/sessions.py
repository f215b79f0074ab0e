"""Incremental sessionization of each user's ratings.

An out-of-order event can merge two stored sessions of any age, so each micro-batch reopens the
sessions it could affect and rebuilds them from the stored events. Both tables are bucketed by user,
and a batch reads only its own users' buckets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    floor,
    hour,
    lag,
    lit,
    make_dt_interval,
    minute,
    to_date,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from halfstar.operators.cleaning import RATING_COLUMNS, filter_rating_events
from halfstar.operators.skew import Lookup
from halfstar.sources.buckets import BUCKET, matching_buckets_filter, with_bucket_column
from halfstar.sources.scratch import materialize
from halfstar.sources.store import Transaction, Snapshot
from halfstar.streaming.sinks import start_foreach_batch_sink

GAP_MINUTES = 30

_SESSION_KEYS = ["user_id", "started_at"]
_SCHEMA = (
    "user_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
    f"n_ratings bigint, n_items bigint, mean_rating double, {BUCKET} int"
)


def start_sessions(
    events: DataFrame,
    output_dir: str,
    gap_minutes: int = GAP_MINUTES,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a sessions table, including each user's latest session, which may still be open."""

    def update_sessions(batch: DataFrame, txn: Transaction) -> None:
        new_events = txn.append("events", with_bucket_column(batch, "user_id"))
        bucket_filter = matching_buckets_filter(new_events)
        active_users = new_events.groupBy("user_id").agg(
            F.min("received_at").alias("since"), count("*").alias("n")
        )
        reopened = materialize(
            txn.read("sessions")
            .where(bucket_filter)
            .join(active_users, "user_id")
            .where(col("since") - col("ended_at") <= _minutes_interval(gap_minutes))
        )
        cutoffs = Lookup.build(
            active_users.union(reopened.select(*_SESSION_KEYS, "n_ratings"))
            .groupBy("user_id")
            .agg(F.min("since").alias("since"), F.sum("n").alias("n")),
            ["user_id"],
            "n",
            first_day=unix_date(to_date(F.min("since"))),
        )
        # A literal lower bound lets the scan skip files from earlier dates.
        start_date = date_from_unix_date(lit(cutoffs.totals["first_day"]))
        recent_events = txn.read("events").where(
            bucket_filter & (col("received_at") >= start_date)
        )
        affected_events = cutoffs.attach_to(recent_events).where(
            col("received_at") >= col("since")
        )
        rebuilt = sessions(
            materialize(affected_events.select(*batch.columns).distinct()), gap_minutes
        )
        # Key-only tombstones delete sessions that have been merged into another session.
        changes = rebuilt.unionByName(
            reopened.select(*_SESSION_KEYS), allowMissingColumns=True
        )
        changes = with_bucket_column(changes, "user_id")
        txn.upsert(
            "sessions", changes, [*_SESSION_KEYS, BUCKET], deleted_if_null="n_ratings"
        )

    ratings = filter_rating_events(events).select(
        "event_id", *RATING_COLUMNS, "received_at"
    )
    return start_foreach_batch_sink(
        ratings, output_dir, {"sessions": _SCHEMA}, update_sessions, interval
    )


def read_sessions(snapshot: Snapshot) -> DataFrame:
    """Read the sessions written by `start_sessions`."""
    return snapshot.read("sessions").drop(BUCKET)


def sessions(ratings: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Sessionize each user's ratings, splitting on `received_at` gaps longer than `gap_minutes`.

    Ratings in the same `gap_minutes` time slot always share a session, so the window runs over
    slots instead of ratings. Its size is bounded by elapsed time, not by a user's rating count.
    """
    ts = col("received_at")
    epoch_minute = (
        unix_date(to_date(ts)).cast("bigint") * 24 + hour(ts)
    ) * 60 + minute(ts)
    slotted_ratings = ratings.withColumn("slot", floor(epoch_minute / gap_minutes))
    user_window = Window.partitionBy("user_id").orderBy("slot")
    is_same_session = col("first_at") - lag("last_at").over(
        user_window
    ) <= _minutes_interval(gap_minutes)
    slots = (
        slotted_ratings.groupBy("user_id", "slot")
        .agg(
            count("*").alias("n"),
            F.min(ts).alias("first_at"),
            F.max(ts).alias("last_at"),
        )
        .withColumn("opened_at", when(is_same_session, None).otherwise(col("first_at")))
        .select(
            "user_id",
            "slot",
            "n",
            F.max("opened_at").over(user_window).alias("started_at"),
        )
    )
    return (
        Lookup.build(slots, ["user_id", "slot"], "n")
        .attach_to(slotted_ratings)
        .groupBy(*_SESSION_KEYS)
        .agg(
            F.max(ts).alias("ended_at"),
            count("*").alias("n_ratings"),
            count_distinct("item_id").alias("n_items"),
            avg("rating").alias("mean_rating"),
        )
    )


def _minutes_interval(minutes: int) -> Column:
    return make_dt_interval(mins=lit(minutes))
