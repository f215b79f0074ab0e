"""Streaming jobs that process all available data in a table and return their stored results.

When rerun with the same `output_dir`, a job resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import model_store
from halfstar.operators.baseline import BaselineModel
from halfstar.plans import inputs
from halfstar.sources.store import TableStore
from halfstar.sources.tables import stream_table
from halfstar.streaming import (
    aggregates,
    current_means,
    errors,
    lines,
    recommendations,
    sessions,
    trending,
)
from halfstar.streaming.sinks import finish


def stream_ingest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest valid rating lines exactly once and return them; invalid lines are quarantined."""
    output_path = f"{inputs.open_output_store(spark, output_dir).path}/lines"
    line_stream = stream_table(spark, data_dir, "rating_lines")
    finish(lines.start_ingestion(line_stream, output_path))
    return lines.read_loaded_lines(line_stream, output_path).typed


def stream_rating_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the count, mean, min and max of streamed ratings: overall, per user and per item."""
    store = inputs.open_output_store(spark, output_dir)
    finish(aggregates.start_statistics(_read_event_stream(spark, data_dir), store.path))
    return store.read(aggregates.STATISTICS_TABLE)


def stream_current_item_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each item's mean over streamed ratings, excluding superseded and withdrawn ones."""
    store = inputs.open_output_store(spark, output_dir)
    finish(
        current_means.start_current_means(
            _read_event_stream(spark, data_dir), store.path
        )
    )
    return current_means.read_current_means(store.latest())


def stream_daily_item_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each item's daily count and mean; write events over a day late to `late_events/`."""
    store = inputs.open_output_store(spark, output_dir)
    events = _read_event_stream(spark, data_dir)
    finish(
        aggregates.start_daily_ratings(events, store.path),
        aggregates.start_late_events(events, f"{store.path}/late_events"),
    )
    return store.read(aggregates.DAILY_RATINGS_TABLE)


def stream_trending_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each day's top ten items by distinct raters over a trailing seven-day window."""
    store = inputs.open_output_store(spark, output_dir)
    finish(
        trending.start_trending_items(_read_event_stream(spark, data_dir), store.path)
    )
    return store.read(trending.TRENDING_TABLE)


def stream_rating_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each user's ratings into sessions that end after over 30 minutes of inactivity."""
    store = inputs.open_output_store(spark, output_dir)
    finish(sessions.start_sessions(_read_event_stream(spark, data_dir), store.path))
    return sessions.read_sessions(store.latest())


def stream_prediction_error(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute daily error and coverage on streamed ratings for a baseline fitted on history."""
    store = inputs.open_output_store(spark, output_dir)
    model = _load_or_fit_model(spark, data_dir, store)
    finish(
        errors.start_daily_errors(
            _read_event_stream(spark, data_dir), model, store.path
        )
    )
    return errors.daily_errors(store.latest())


def stream_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top five recommendations for each user in the stream, refreshed as they rate."""
    store = inputs.open_output_store(spark, output_dir)
    model = _load_or_fit_model(spark, data_dir, store)
    history = inputs.history(spark, data_dir)
    events = _read_event_stream(spark, data_dir)
    finish(recommendations.start_recommendations(events, model, history, store.path))
    return recommendations.read_recommendations(store.latest())


def _read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "rating_events")


def _load_or_fit_model(
    spark: SparkSession, data_dir: str, store: TableStore
) -> BaselineModel:
    """Load the stored model, or fit and store it on the first run so resumed jobs reuse it."""
    if store.exists():
        return model_store.load_model(store.latest())
    return model_store.publish_model(
        store, inputs.fit_baseline_on_history(spark, data_dir)
    )
