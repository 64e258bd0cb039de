"""Run streaming queries with checkpointing."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

NO_PAUSE = "0 seconds"

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    writer: DataStreamWriter,
    progress: str,
    *,
    endless: bool = False,
    interval: str = NO_PAUSE
) -> StreamingQuery:
    """Start or resume a query, using ``progress`` as its checkpoint directory.

    If ``endless`` is set, the query triggers every ``interval``. Otherwise it processes the data
    available at startup and stops.
    """
    trigger = {"processingTime": interval} if endless else {"availableNow": True}
    return writer.option("checkpointLocation", progress).trigger(**trigger).start()


def await_termination(query: StreamingQuery) -> None:
    """Block until a query terminates and propagate any failure. An interrupt stops the query."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def drain(writer: DataStreamWriter, progress: str) -> None:
    """Process everything that has arrived since the last run, then stop."""
    await_termination(start(writer, progress))


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context.

    Existing session settings take precedence. Spark's default store holds all state on the heap,
    which is only suitable for bounded state.
    """
    unset_keys = [
        key for key in _ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
