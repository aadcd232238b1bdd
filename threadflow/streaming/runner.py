"""Start and monitor streaming queries that process micro-batches with ``foreachBatch``."""

import signal
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from threadflow.sources.files import StoragePath
from threadflow.workspace import (
    SHUFFLE_PARTITIONS_CONF_KEY,
    default_settings,
    releasing_stages,
    task_count,
)

BatchHandler = Callable[[DataFrame, str], object]

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
# Late messages are never dropped, so state is unbounded and must be stored on disk.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On mounted disks, the default checkpoint file manager spawns several processes per file rename.
_MOUNTED_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}
_MONITOR_INTERVAL_SECONDS = 0.05


def resolve_checkpoint_dir(spark: SparkSession, path: str, replay: bool = False) -> str:
    """Return the latest checkpoint directory under ``path``, or a new one if ``replay`` is set.

    Subsequent runs resume from the replay's checkpoint. Older checkpoints are left in place.
    """
    versions = StoragePath(spark, path).names("[0-9]" * 6)
    return f"{path}/{int(versions[-1]) + replay if versions else 0:06d}"


def start_stream(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    every_seconds: float | None = None,
) -> StreamingQuery:
    """Start or resume a query that calls ``handler(batch, label)`` for each micro-batch.

    Batch labels are stable across retries; a new ``checkpoint_dir`` produces different labels.
    ``every_seconds`` is the trigger interval. If None, the query processes available input and stops.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with releasing_stages():
            handler(batch, f"{query_id}.{batch_id}")

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    if every_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{int(every_seconds * 1000)} milliseconds"
        )
    # Each shuffle partition has its own state store, so the partition count cannot change later.
    settings = _ROCKSDB_STATE_CONF | {
        SHUFFLE_PARTITIONS_CONF_KEY: str(task_count(spark))
    }
    if StoragePath(spark, checkpoint_dir).is_mounted():
        settings |= _MOUNTED_CHECKPOINT_CONF
    with default_settings(spark, settings):
        return writer.start(checkpointLocation=checkpoint_dir)


@contextmanager
def _defer_interrupts() -> Iterator[list]:
    """Collect SIGINT signals in a list, since raising immediately could break a JVM call."""
    interrupts = []
    if threading.current_thread() is not threading.main_thread():
        yield interrupts
        return
    previous_handler = signal.signal(
        signal.SIGINT, lambda signum, frame: interrupts.append(signum)
    )
    try:
        yield interrupts
    finally:
        signal.signal(signal.SIGINT, previous_handler)


def supervise_queries(*queries: StreamingQuery) -> None:
    """Wait until all queries terminate, one fails or the user interrupts, then stop them all.

    Any failure or interrupt propagates after the queries have stopped.
    """
    try:
        with _defer_interrupts() as interrupts:
            while not interrupts and any(query.isActive for query in queries):
                if any(query.exception() for query in queries):
                    break
                time.sleep(_MONITOR_INTERVAL_SECONDS)
        for query in queries:
            if error := query.exception():
                raise error
        if interrupts:
            raise KeyboardInterrupt
    finally:
        for query in queries:
            query.stop()


def run_stream(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    every_seconds: float | None = None,
) -> None:
    """Start a streaming query and monitor it until it terminates.

    With a processing-time trigger, an interrupt is a normal shutdown. With ``availableNow``,
    it is re-raised so that a partial result is not mistaken for a complete one.
    """
    try:
        supervise_queries(start_stream(stream, handler, checkpoint_dir, every_seconds))
    except KeyboardInterrupt:
        if every_seconds is None:
            raise
