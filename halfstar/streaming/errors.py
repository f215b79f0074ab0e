"""Track a fixed model's prediction error and coverage on incoming ratings, by arrival date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    isnotnull,
    isnull,
    to_date,
    try_divide,
)
from pyspark.sql.streaming import StreamingQuery

from halfstar.operators.baseline import BaselineModel
from halfstar.operators.cleaning import RATING_COLUMNS, filter_rating_events
from halfstar.operators.evaluation import abs_error
from halfstar.sources.scratch import materialize
from halfstar.sources.store import Transaction, Snapshot
from halfstar.streaming.aggregates import deduplicate_events
from halfstar.streaming.sinks import start_foreach_batch_sink

_TOTALS_SCHEMA = "received_on date, n_events bigint, n_scored bigint, n_cold_item bigint, error double"


def start_daily_errors(
    events: DataFrame,
    model: BaselineModel,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain daily error totals, scoring each batch as a table so hot keys can be salted."""
    is_scored = isnotnull("user_mean")

    def update_totals(batch: DataFrame, txn: Transaction) -> None:
        batch_totals = (
            model.with_statistics(materialize(batch))
            .groupBy("received_on")
            .agg(
                count("*").alias("n_events"),
                count_if(is_scored).alias("n_scored"),
                count_if(is_scored & isnull("item_deviation")).alias("n_cold_item"),
                F.sum(abs_error(model.predictions.baseline)).alias("error"),
            )
        )
        combined = batch_totals.unionByName(txn.read("daily_errors"))
        sum_exprs = (
            F.sum(name).alias(name) for name in batch_totals.drop("received_on").columns
        )
        txn.replace("daily_errors", combined.groupBy("received_on").agg(*sum_exprs))

    received_on = to_date("received_at").alias("received_on")
    ratings = deduplicate_events(filter_rating_events(events, model.scale)).select(
        *RATING_COLUMNS, received_on
    )
    return start_foreach_batch_sink(
        ratings, output_dir, {"daily_errors": _TOTALS_SCHEMA}, update_totals, interval
    )


def daily_errors(snapshot: Snapshot) -> DataFrame:
    """Return the daily MAE and counts of all events, scored events and scored cold-start items."""
    mae = try_divide("error", "n_scored")
    return snapshot.read("daily_errors").withColumn("mae", mae).drop("error")
