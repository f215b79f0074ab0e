"""Refresh a user's recommendations whenever they rate an item, using a fixed item model."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from halfstar.operators.baseline import (
    BaselineModel,
    build_user_lookup,
    compute_user_totals,
)
from halfstar.operators.cleaning import RATING_COLUMNS, filter_rating_events
from halfstar.operators.skew import count_by
from halfstar.operators.top_lists import (
    built_in_scores,
    precompute_shortlists,
    top_unrated,
)
from halfstar.sources.buckets import matching_buckets_filter, with_bucket_column
from halfstar.sources.scratch import materialize
from halfstar.sources.store import Transaction, TableStore, Snapshot
from halfstar.streaming.sinks import start_foreach_batch_sink

_SCHEMA = "user_id bigint, rank int, item_id bigint, prediction double"


def start_recommendations(
    events: DataFrame,
    model: BaselineModel,
    history: DataFrame,
    output_dir: str,
    n: int = 5,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert recommendations for the users in each micro-batch, leaving other users unchanged.

    `model` must be fitted on `history`. A user's mean and rated items come from the history plus
    all their events so far. Item deviations and penalties are fixed, so the first run buckets the
    history by user and precomputes the candidate items. Each batch then reads only its users'
    buckets and those candidates.
    """
    scores = built_in_scores(model, "popularity")
    with TableStore(events.sparkSession, output_dir).publishing() as init_txn:
        if "history" not in init_txn:
            init_txn.replace(
                "history",
                with_bucket_column(history.select(*RATING_COLUMNS), "user_id"),
            )
            init_txn.replace("shortlists", precompute_shortlists(model, scores))

    def update_recommendations(batch: DataFrame, txn: Transaction) -> None:
        new_events = txn.append("events", with_bucket_column(batch, "user_id"))
        active_users = count_by(new_events, "user_id", "n_events")
        bucket_filter = matching_buckets_filter(new_events)
        user_events = active_users.attach_to(
            txn.read("events").where(bucket_filter), "left_semi"
        ).distinct()
        user_history = txn.read("history").where(bucket_filter)
        user_history = model.users.with_rows(active_users.rows).attach_to(
            user_history, "left_semi"
        )
        user_ratings = materialize(
            user_events.select(*RATING_COLUMNS).unionByName(
                user_history.select(*RATING_COLUMNS)
            )
        )
        user_lookup = build_user_lookup(compute_user_totals(user_ratings))
        recommendations = top_unrated(
            model,
            user_ratings,
            scores,
            n,
            user_lookup,
            shortlists=txn.read("shortlists"),
        )
        # Key-only tombstones clear the recommendations of users who have rated every item.
        tombstones = active_users.rows.select("user_id")
        changes = recommendations.drop("predictor").unionByName(
            tombstones, allowMissingColumns=True
        )
        txn.upsert("lists", changes, ["user_id"], deleted_if_null="rank")

    ratings = filter_rating_events(events, model.scale).select(
        "event_id", *RATING_COLUMNS
    )
    return start_foreach_batch_sink(
        ratings, output_dir, {"lists": _SCHEMA}, update_recommendations, interval
    )


def read_recommendations(snapshot: Snapshot) -> DataFrame:
    """Read the recommendations written by `start_recommendations`."""
    return snapshot.read("lists")
