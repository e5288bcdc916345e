"""Run streaming queries in micro-batches and deduplicate redelivered rows."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from threading import Lock

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.sources.files import (
    read_json_metadata,
    read_table,
    safe_overwrite_writer,
)

CHECKPOINT = "checkpoint"
CURRENT_BATCH = "current_batch"

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 1_000

# Without a watermark, state outgrows the heap, so default to RocksDB. Session settings take priority.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()

_AQE_SETTING = "spark.sql.adaptive.enabled"


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row of `stream_df` once, in the micro-batch where it first arrives.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle, so a source that
    keeps repeating one row cannot overload a task. In a stream, `current_timestamp` is the batch
    timestamp, even on replay, so a row is new if and only if it was seen at a single timestamp.
    """
    grouped = stream_df.withColumn("_seen", F.current_timestamp()).groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg((F.min("_seen") == F.max("_seen")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def deduplicate_stream_by_key(stream_df: DataFrame, key: str) -> DataFrame:
    """Like `deduplicate_stream`, but for wide rows identified by `key`: state stores only the keys.

    Each Arrow batch is deduplicated before the shuffle, so duplicates cannot overload a task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def has_checkpoint(spark: SparkSession, folder: str) -> bool:
    """Return whether a streaming checkpoint exists under `folder`."""
    return bool(read_json_metadata(spark, f"{folder}/{CHECKPOINT}/metadata"))


def run_batches(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
    mode: str = "update",
    reads_once: bool = False,
) -> None:
    """Call `process_batch` with each micro-batch and its id, checkpointing under `folder`.

    Each batch is first staged to Parquet, overwriting the previous one. This updates the streaming
    state exactly once however often `process_batch` reads the rows, and gives the planner accurate
    sizes for joins. Set `reads_once` to skip staging if it consumes all rows in a single action.
    """
    spark = stream_df.sparkSession
    staging_path = f"{folder}/{CURRENT_BATCH}"

    def process_staged(batch_df: DataFrame, batch_id: int) -> None:
        safe_overwrite_writer(batch_df, staging_path).parquet(staging_path)
        process_batch(read_table(spark, staging_path, batch_df.schema), batch_id)

    def process_directly(batch_df: DataFrame, batch_id: int) -> None:
        # A stateful stream runs in its own session with AQE disabled. The batch is already planned,
        # so use the parent session's setting: `process_batch` needs AQE to split large partitions.
        batch_conf = batch_df.sparkSession.conf
        original_aqe = batch_conf.get(_AQE_SETTING)
        batch_conf.set(_AQE_SETTING, spark.conf.get(_AQE_SETTING))
        try:
            process_batch(batch_df, batch_id)
        finally:
            batch_conf.set(_AQE_SETTING, original_aqe)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    batch_handler = process_directly if reads_once else process_staged
    writer = (
        stream_df.writeStream.outputMode(mode)
        .trigger(**trigger)
        .foreachBatch(batch_handler)
    )
    with _QUERY_START_LOCK, _apply_state_settings(spark):
        query = writer.option("checkpointLocation", f"{folder}/{CHECKPOINT}").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_and_get_latest_batch(stream_df: DataFrame, folder: str, mode: str) -> DataFrame:
    """Process all available data and return the latest batch, which may be from an earlier run."""
    run_batches(stream_df, folder, lambda batch_df, batch_id: None, mode=mode)
    return read_table(
        stream_df.sparkSession, f"{folder}/{CURRENT_BATCH}", stream_df.schema
    )


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Set state store defaults temporarily, since a query copies the session config on start."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
