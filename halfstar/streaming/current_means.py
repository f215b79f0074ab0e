"""Incrementally maintain mean item ratings as users update and retract their ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    try_divide,
)
from pyspark.sql.streaming import StreamingQuery

from halfstar.operators.cleaning import PAIR_KEY
from halfstar.operators.current import (
    DECISIONS_TABLE,
    get_latest_events,
    filter_superseding_records,
)
from halfstar.sources.buckets import BUCKET, matching_buckets_filter, with_bucket_column
from halfstar.sources.scratch import materialize
from halfstar.sources.store import Transaction, Snapshot
from halfstar.streaming.sinks import start_foreach_batch_sink

# Use decimal sums so that retracting a rating leaves no floating-point error.
_DECIMAL_TYPE = "decimal(38,15)"
_TOTALS_SCHEMA = f"item_id bigint, {BUCKET} int, n_current bigint, rating_sum {_DECIMAL_TYPE}, n_pairs bigint"


def start_current_means(
    events: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest event per user-item pair and per-item totals over those events.

    Each micro-batch applies its changes to the totals as deltas, reading only the buckets that
    contain its pairs and items.
    """
    table_schemas = {
        DECISIONS_TABLE: _resolve_latest_events(events).schema,
        "totals": _TOTALS_SCHEMA,
    }
    return start_foreach_batch_sink(
        events, output_dir, table_schemas, _upsert_batch, interval
    )


def read_current_means(snapshot: Snapshot) -> DataFrame:
    """Return each item's current rating count, mean rating and number of retracted pairs."""
    return snapshot.read("totals").select(
        "item_id",
        "n_current",
        try_divide(col("rating_sum").cast("double"), "n_current").alias("mean_rating"),
        (col("n_pairs") - col("n_current")).alias("n_withdrawn"),
    )


def _resolve_latest_events(events: DataFrame) -> DataFrame:
    return with_bucket_column(get_latest_events(events), *PAIR_KEY)


def _upsert_batch(batch: DataFrame, draft: Transaction) -> None:
    latest_events = materialize(_resolve_latest_events(batch))
    stored_events = draft.read(DECISIONS_TABLE).where(
        matching_buckets_filter(latest_events)
    )
    changes = materialize(filter_superseding_records(latest_events, stored_events))
    draft.upsert(DECISIONS_TABLE, changes.drop("previous"), [*PAIR_KEY, BUCKET])

    item_changes = with_bucket_column(changes, "item_id")
    item_keys = ["item_id", BUCKET]
    deltas = item_changes.groupBy(*item_keys).agg(
        (count("rating") - count("previous.rating")).alias("n_current"),
        F.sum(_to_decimal("rating") - _to_decimal("previous.rating"))
        .cast(_DECIMAL_TYPE)
        .alias("rating_sum"),
        count_if(isnull("previous")).alias("n_pairs"),
    )
    stored_totals = (
        draft.read("totals")
        .where(matching_buckets_filter(item_changes))
        .join(deltas, "item_id", "left_semi")
    )
    sum_exprs = (F.sum(name).alias(name) for name in deltas.drop(*item_keys).columns)
    draft.upsert(
        "totals",
        deltas.unionByName(stored_totals).groupBy(*item_keys).agg(*sum_exprs),
        item_keys,
    )


def _to_decimal(rating_col: str) -> Column:
    return coalesce(rating_col, lit(0.0)).cast("decimal(17,15)")
