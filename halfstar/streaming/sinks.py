"""Streaming sinks with exactly-once output across restarts."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from halfstar.sources.scratch import scratch_scope
from halfstar.sources.store import Transaction, TableStore

# State grows with the stream, so store it on disk in RocksDB unless the session overrides this.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_foreach_batch_sink(
    stream: DataFrame,
    output_dir: str,
    table_schemas: Mapping[str, StructType | str],
    process_batch: Callable[[DataFrame, Transaction], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and a transaction on the store in `output_dir`.

    Tables in `table_schemas` are created empty if missing. Each batch's changes are committed
    atomically with its batch ID, so a batch replayed after a restart is skipped. With a trigger
    `interval` such as "1 minute" the query keeps running; otherwise it stops after processing all
    available data.
    """
    with TableStore(stream.sparkSession, output_dir).publishing() as init_txn:
        for name, schema in table_schemas.items():
            init_txn.declare(
                name, StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with scratch_scope(spark), TableStore(spark, output_dir).publishing() as txn:
            if txn.facts.get("last_batch") == batch_id:
                # Spark commits query state only if the batch is executed, so run a no-op write.
                batch.write.save(format="noop", mode="append")
            else:
                process_batch(batch, txn)
                txn.facts["last_batch"] = batch_id

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    return _start(stream.sparkSession, writer, f"{output_dir}/_checkpoint", interval)


def start_upsert_sink(
    updates: DataFrame,
    output_dir: str,
    table: str,
    keys: Sequence[str],
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregation by `keys` into `table` of the store in `output_dir`."""

    def upsert_batch(batch: DataFrame, txn: Transaction) -> None:
        txn.upsert(table, batch, keys)

    return start_foreach_batch_sink(
        updates, output_dir, {table: updates.schema}, upsert_batch, interval
    )


def start_append_sink(
    stream: DataFrame,
    output_dir: str,
    partition_by: Sequence[str] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Append `stream` to Parquet in `output_dir`. The metadata log ensures exactly-once output."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", output_dir)
        .partitionBy(*partition_by)
    )
    return _start(stream.sparkSession, writer, f"{output_dir}/_checkpoint", interval)


def finish(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _use_rocksdb_state_store(spark):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Apply RocksDB defaults temporarily, since a query copies the session config at startup."""
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
