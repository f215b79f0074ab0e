"""Stateful streaming aggregations over rating events.

Events can be redelivered at any time, so the deduplication state retains every event ID unless
`with_watermark` is applied to the stream. Each micro-batch writes only the groups it updates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnull,
    lit,
    make_dt_interval,
    to_date,
    to_timestamp,
)
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.scale import LIKE_THRESHOLD
from halfstar.operators.cleaning import filter_rating_events
from halfstar.operators.reshape import explode_cases
from halfstar.operators.statistics import rating_metrics
from halfstar.streaming.sinks import start_append_sink, start_upsert_sink

STATISTICS_TABLE = "statistics"
DAILY_RATINGS_TABLE = "daily_ratings"

# An event is late if `received_at` is more than this many hours after `rated_at`.
MAX_DELAY_HOURS = 24

_WATERMARK_COLUMN = "feed_time"


def with_watermark(events: DataFrame, delay_threshold: str) -> DataFrame:
    """Add a watermark on arrival time with the given `delay_threshold`, e.g. "30 days".

    This bounds deduplication state, but drops events first delivered behind the watermark.
    """
    return events.withColumn(
        _WATERMARK_COLUMN, to_timestamp("received_at")
    ).withWatermark(_WATERMARK_COLUMN, delay_threshold)


def start_statistics(
    events: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the rating count, mean and range globally, per user and per item."""
    group_keys = {
        "global": lit(0).cast("bigint"),
        "user": col("user_id"),
        "item": col("item_id"),
    }
    groupings = explode_cases(
        "side", {level: {"id": key} for level, key in group_keys.items()}
    )
    ratings = deduplicate_events(filter_rating_events(events)).select(
        groupings, "rating"
    )
    statistics = ratings.groupBy("side", "id").agg(*rating_metrics())
    return start_upsert_sink(
        statistics, output_dir, STATISTICS_TABLE, ["side", "id"], interval
    )


def start_daily_ratings(
    events: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the count, mean and likes per item and rating date, excluding late events."""
    daily_stats = (
        deduplicate_events(filter_rating_events(events).where(~_is_late()))
        .groupBy("item_id", to_date("rated_at").alias("rated_on"))
        .agg(
            count("*").alias("n_ratings"),
            avg("rating").alias("mean_rating"),
            count_if(col("rating") >= LIKE_THRESHOLD).alias("n_likes"),
        )
    )
    return start_upsert_sink(
        daily_stats, output_dir, DAILY_RATINGS_TABLE, ["item_id", "rated_on"], interval
    )


def start_late_events(
    events: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append the late and undated events excluded by `start_daily_ratings` to a table."""
    late_events = deduplicate_events(filter_rating_events(events).where(_is_late()))
    return start_append_sink(late_events, output_dir, interval=interval)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events by `event_id` and, if present, the watermark column."""
    return events.dropDuplicates(
        [name for name in ("event_id", _WATERMARK_COLUMN) if name in events.columns]
    )


def _is_late() -> Column:
    delay = col("received_at") - col("rated_at")
    return isnull("rated_at") | (delay > make_dt_interval(hours=lit(MAX_DELAY_HOURS)))
