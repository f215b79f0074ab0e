"""Streaming ingestion of rating lines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.scale import FIVE_STAR_SCALE, RatingScale
from halfstar.sources.ingest import LoadedLines, route_lines
from halfstar.sources.text import parse_rating_lines
from halfstar.streaming.sinks import start_append_sink


def start_ingestion(
    lines: DataFrame,
    output_dir: str,
    scale: RatingScale = FIVE_STAR_SCALE,
    interval: str | None = None,
) -> StreamingQuery:
    """Append valid lines to a typed table and quarantine invalid ones, in one commit per batch."""
    return start_append_sink(
        route_lines(parse_rating_lines(lines, scale)), output_dir, ["area"], interval
    )


def read_loaded_lines(lines: DataFrame, output_dir: str) -> LoadedLines:
    """Read the rows that `start_ingestion` has written to `output_dir` from the `lines` stream."""
    schema = route_lines(parse_rating_lines(lines)).schema
    return LoadedLines(lines.sparkSession.read.schema(schema).parquet(output_dir))
