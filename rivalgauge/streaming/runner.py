"""Helpers to run a stream over all available input and write its results to a table."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from rivalgauge.operators.groups import latest
from rivalgauge.session import default_settings
from rivalgauge.sources.folders import Folder
from rivalgauge.sources.upserts import UpsertTable

# State is unbounded without a watermark, so store it on disk and use changelog checkpointing.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would add a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # A join has four state stores per partition, and each would preallocate disk space.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def _run_available_now(writer: DataStreamWriter, folder: Folder) -> None:
    """Process all input that has arrived since the last checkpoint in `folder`."""
    writer = writer.option("checkpointLocation", (folder / "progress").path)
    with default_settings(folder.spark, _ROCKSDB_STATE_SETTINGS):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(stream: DataFrame, folder: Folder) -> DataFrame:
    """Append a stream to the table in `folder` exactly once and return the full table."""
    table = folder / "table"
    _run_available_now(
        stream.writeStream.format("parquet").option("path", table.path), folder
    )
    return table.read_table(stream.schema)


def run_foreach_batch(
    stream: DataFrame, folder: Folder, *handlers: Callable[[DataFrame], None]
) -> None:
    """Run `handlers` on each micro-batch. They must be idempotent, as a restart may replay one."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if len(handlers) > 1:
            batch.persist()
        try:
            for handler in handlers:
                handler(batch)
        finally:
            batch.unpersist()

    _run_available_now(stream.writeStream.foreachBatch(process_batch), folder)


def aggregate_table(folder: Folder, schema: str, keys: Sequence[str]) -> UpsertTable:
    """Return a streaming aggregate's table, which keeps the latest row per key by `batch_id`."""
    deduplicate = partial(latest, keys=keys, order=["batch_id"])
    return UpsertTable(folder / "table", f"{schema}, batch_id bigint", deduplicate)


def upsert_aggregate(aggregate: DataFrame, table: UpsertTable, folder: Folder) -> None:
    """Upsert the changed rows of a streaming aggregate into an `aggregate_table`."""

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.withColumn("batch_id", lit(batch_id).cast("bigint")))

    _run_available_now(
        aggregate.writeStream.outputMode("update").foreachBatch(upsert_batch), folder
    )
