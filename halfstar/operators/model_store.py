"""Persist a baseline model in a table store and update it incrementally."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from halfstar.functions.scale import RatingScale
from halfstar.operators.baseline import (
    BaselineModel,
    build_item_lookup,
    build_user_lookup,
    compute_user_totals,
)
from halfstar.operators.cleaning import RATING_COLUMNS, filter_rating_events
from halfstar.operators.skew import Lookup
from halfstar.sources.scratch import materialize_with_metrics
from halfstar.sources.store import Transaction, TableStore, Snapshot


def save_model(txn: Transaction, model: BaselineModel) -> None:
    """Write the lookups and rating scale needed for scoring with `model` to `txn`."""
    model.users.save(txn, "users")
    model.items.save(txn, "items")
    txn.facts["scale"] = asdict(model.scale)


def load_model(snapshot: Snapshot) -> BaselineModel:
    """Load a model written by `save_model`."""
    scale = RatingScale(**snapshot.facts["scale"])
    return BaselineModel(
        Lookup.load(snapshot, "users"), Lookup.load(snapshot, "items"), scale
    )


def publish_model(store: TableStore, model: BaselineModel) -> BaselineModel:
    """Publish a newly fitted model as the store's current version and return the reloaded model."""
    with store.publishing() as txn:
        txn.clear()
        save_model(txn, model)
    return load_model(store.latest())


def refresh_model(
    store: TableStore, history: DataFrame, events: DataFrame
) -> DataFrame:
    """Add the ratings in `events` to the stored model, which was originally fitted on `history`.

    The store tracks applied events, so replaying them is idempotent. Returns the per-item changes
    from the last refresh that modified the model.
    """
    with store.publishing() as txn:
        old_model = load_model(txn)
        train = history.select(*RATING_COLUMNS)
        new_events = (
            filter_rating_events(events, old_model.scale)
            .select("event_id", *RATING_COLUMNS)
            .distinct()
        )
        if "applied_events" in txn:
            applied_events = txn.read("applied_events")
            train = train.unionByName(applied_events.select(*RATING_COLUMNS))
            new_events = new_events.join(applied_events, "event_id", "left_anti")
        new_events, metrics = materialize_with_metrics(new_events, n=F.count("*"))
        if metrics["n"] or "movements" not in txn:
            new_model = extend_model(old_model, train, new_events)
            save_model(txn, new_model)
            txn.append("applied_events", new_events)
            txn.replace("movements", compare_item_stats(old_model, new_model))
    return txn.read("movements")


def extend_model(
    model: BaselineModel, train: DataFrame, new_ratings: DataFrame
) -> BaselineModel:
    """Return `model`, which was fitted on `train`, incrementally updated with `new_ratings`.

    A new rating changes the user's mean, and therefore the deviations of all their earlier ratings.
    Only those deviations are recomputed; other users' are left unchanged.
    """
    user_totals = model.users.rows.drop("user_mean").unionByName(
        compute_user_totals(new_ratings)
    )
    users = build_user_lookup(
        user_totals.groupBy("user_id").agg(
            F.sum("user_count").alias("user_count"), F.sum("user_sum").alias("user_sum")
        )
    )
    old_means = model.users.rows.select("user_id", col("user_mean").alias("old_mean"))
    changed_users = users.rows.join(old_means, "user_id").where(
        col("user_mean") != col("old_mean")
    )

    rating = col("rating")
    count = col("item_count")
    deviation = model.scale.deviation(rating, col("user_mean"))
    deviation_delta = deviation - model.scale.deviation(rating, col("old_mean"))
    old_item_totals = model.items.rows.select(
        "item_id", count, count * col("item_mean"), count * col("item_deviation")
    )
    affected_ratings = Lookup.build(changed_users, ["user_id"], "user_count").attach_to(
        train
    )
    partial_sums = (
        old_item_totals.union(
            affected_ratings.select("item_id", lit(0), lit(0.0), deviation_delta)
        )
        .union(
            users.attach_to(new_ratings).select("item_id", lit(1), rating, deviation)
        )
        .toDF("item_id", "n", "rating_sum", "deviation_sum")
    )
    items = partial_sums.groupBy("item_id").agg(
        F.sum("n").alias("item_count"),
        (F.sum("rating_sum") / F.sum("n")).alias("item_mean"),
        (F.sum("deviation_sum") / F.sum("n")).alias("item_deviation"),
    )
    return BaselineModel(users, build_item_lookup(items), model.scale)


def compare_item_stats(old_model: BaselineModel, new_model: BaselineModel) -> DataFrame:
    """Compare each item's rating count and deviation in `new_model` against `old_model`."""
    old_stats = old_model.items.rows.select(
        "item_id",
        col("item_count").alias("old_count"),
        col("item_deviation").alias("old_deviation"),
    )
    return new_model.items.rows.join(old_stats, "item_id", "left").select(
        "item_id",
        col("item_count").alias("n_ratings"),
        (col("item_count") - coalesce("old_count", lit(0))).alias("n_added"),
        col("item_deviation").alias("deviation"),
        "old_deviation",
    )
