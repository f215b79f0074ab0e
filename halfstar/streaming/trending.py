"""Daily rankings of trending items by distinct users over a sliding window.

Distinct counts are not additive across micro-batches, so events are stored in a table and each
batch recomputes the windows that overlap its dates. Date filters skip older files, so the cost of
a batch does not grow with the stream's history.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    desc,
    explode,
    isnull,
    lag,
    lit,
    to_date,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from halfstar.operators.cleaning import PAIR_KEY, RATING_COLUMNS, filter_rating_events
from halfstar.operators.ranking import top_per_group
from halfstar.sources.store import Transaction
from halfstar.streaming.sinks import start_foreach_batch_sink

TRENDING_TABLE = "charts"

_SCHEMA = "last_day date, rank int, item_id bigint, n_users bigint, mean_rating double"


def start_trending_items(
    events: DataFrame,
    output_dir: str,
    window_days: int = 7,
    n: int = 10,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the top `n` items per non-empty sliding window of `window_days` arrival dates."""
    lookback_days = window_days - 1

    def update_rankings(batch: DataFrame, txn: Transaction) -> None:
        new_events = txn.append("events", batch)
        min_day, max_day = new_events.agg(
            unix_date(F.min("day")), unix_date(F.max("day"))
        ).first()
        if min_day is None:
            return
        window_events = txn.read("events").where(
            _date_between("day", min_day - lookback_days, max_day + lookback_days)
        )
        rankings = rank_trending_items(window_events.distinct(), window_days, n)
        changes = rankings.where(
            _date_between("last_day", min_day, max_day + lookback_days)
        )
        txn.upsert(TRENDING_TABLE, changes, ["last_day"])

    ratings = filter_rating_events(events).select(
        "event_id", *RATING_COLUMNS, to_date("received_at").alias("day")
    )
    return start_foreach_batch_sink(
        ratings, output_dir, {TRENDING_TABLE: _SCHEMA}, update_rankings, interval
    )


def rank_trending_items(ratings: DataFrame, window_days: int, n: int) -> DataFrame:
    """Return the top `n` items by distinct users per sliding window over the `day` column."""
    previous_day = lag("day").over(Window.partitionBy(*PAIR_KEY).orderBy("day"))
    # Count each user once per window, on the first day in it that they rated the item.
    is_first_in_window = isnull("previous_day") | (
        datediff("last_day", "previous_day") >= window_days
    )
    window_stats = (
        ratings.groupBy(*PAIR_KEY, "day")
        .agg(count("*").alias("n"), F.sum("rating").alias("total"))
        .withColumn("previous_day", previous_day)
        .withColumn(
            "last_day",
            explode(array(*(date_add("day", offset) for offset in range(window_days)))),
        )
        .groupBy("last_day", "item_id")
        .agg(
            count_if(is_first_in_window).alias("n_users"),
            (F.sum("total") / F.sum("n")).alias("mean_rating"),
        )
    )
    rankings = top_per_group(
        window_stats, ["last_day"], [desc("n_users"), "item_id"], n
    )
    return rankings.select("last_day", "rank", "item_id", "n_users", "mean_rating")


def _date_between(date_col: str, *epoch_days: int) -> Column:
    return col(date_col).between(*(date_from_unix_date(lit(day)) for day in epoch_days))
