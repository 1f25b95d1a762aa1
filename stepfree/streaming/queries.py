"""Helpers for starting streaming queries."""

from contextlib import ExitStack

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stepfree.session import setting

# For state too large for the executor heap. Each micro-batch checkpoints only its changes.
ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    writer: DataStreamWriter, target: str, interval: str | None
) -> StreamingQuery:
    """Start a query triggered every ``interval`` (e.g. '1 minute'), or with availableNow if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{target}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_with_rocksdb_state(
    spark: SparkSession, writer: DataStreamWriter, target: str, interval: str | None
) -> StreamingQuery:
    """Like ``start``, but apply ``ROCKSDB_SETTINGS`` to this query only."""
    with ExitStack() as stack:
        for key, value in ROCKSDB_SETTINGS.items():
            stack.enter_context(setting(spark, key, value))
        return start(writer, target, interval)
