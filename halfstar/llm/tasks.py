"""Helpers for processing text in Spark's Python workers in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Target bytes of text that a task processes at once, regardless of Spark's batch size.
BYTES_PER_STEP = 3 << 20


def batch_by_weight(
    items: Iterable, weight_fn: Callable[[Any], int], limit: int
) -> Iterator[list]:
    """Yield batches of consecutive items, ending each once its total weight reaches `limit`."""
    batch, weight = [], 0
    for item in items:
        batch.append(item)
        weight += weight_fn(item)
        if weight >= limit:
            yield batch
            batch, weight = [], 0
    if batch:
        yield batch


def steps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices with about `BYTES_PER_STEP` of `text`, which must be binary and non-null."""
    for batch in batches:
        start = 0
        for sizes in batch_by_weight(
            pc.binary_length(batch["text"]).tolist(), int, BYTES_PER_STEP
        ):
            yield batch.slice(start, len(sizes))
            start += len(sizes)
        release_memory()


def release_memory() -> None:
    """Return unused memory to the OS, so reused workers do not stay at their peak memory usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def map_binary(
    func: Callable[[list[bytes]], Sequence], values: Column, return_type: str
) -> Column:
    """Apply `func`, which maps a list of values to a list of results, to a binary column.

    Nulls are treated as empty bytes. `return_type` is the SQL type of a single result.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in batch_by_weight(
                (v.as_py() or b"" for v in batch), len, BYTES_PER_STEP
            ):
                yield pa.array(func(chunk), arrow_type)
            release_memory()

    return mark_nondeterministic(apply)(values)


def mark_nondeterministic(udf: Callable[..., Column]) -> Callable[..., Column]:
    """Mark `udf` nondeterministic so Spark does not re-evaluate it for a filter on its result."""
    return udf.asNondeterministic()


def cache_per_worker(
    spark: SparkSession, build: Callable, *arguments: Any
) -> Callable[[], Any]:
    """Return a getter that caches `build(*arguments)` in each Python worker, across tasks.

    The arguments are broadcast, so they must be plain data of a fixed size.
    """
    cache_bc = spark.sparkContext.broadcast({"arguments": arguments})

    def get_or_build() -> Any:
        cache = cache_bc.value
        if "built" not in cache:
            cache["built"] = build(*cache["arguments"])
        return cache["built"]

    return get_or_build
