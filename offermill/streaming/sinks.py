"""Streaming sinks and query lifecycle helpers. Sinks resume from checkpoints without duplicates."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from offermill.session import is_local_mode, get_shuffle_partitions, temporary_settings
from offermill.sources import folders
from offermill.sources.tables import TableWriter, registered_location

# Use RocksDB to keep unbounded state on executor disks rather than on the JVM heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each executor hosts many state stores, so cap their total memory and skip disk preallocation.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SUMMARY_STATE_PARTITIONS = 4


@dataclass(frozen=True)
class Target:
    """Output path, checkpoint location and trigger interval of a streaming query.

    With an ``interval`` such as '1 minute', the query runs until stopped. Without one, it processes
    all available data and then terminates, which suits a scheduled job.
    """

    path: str
    checkpoint: str
    interval: str | None = None

    def __post_init__(self) -> None:
        if f"{self.checkpoint}/".startswith(f"{self.path.rstrip('/')}/"):
            raise ValueError("keep the checkpoint outside the table's folder")

    @classmethod
    def under(cls, folder: str, interval: str | None = None) -> "Target":
        """Return a target with output and checkpoint subfolders under ``folder``."""
        return cls(f"{folder}/output", f"{folder}/checkpoint", interval)


def append_to_table(stream_df: DataFrame, target: Target, name: str) -> StreamingQuery:
    """Append rows to a catalog table exactly once. Readers only see committed micro-batches."""
    spark = stream_df.sparkSession
    path = folders.qualify_path(spark, target.path)
    # Spark would ignore the path and append to any existing table with this name.
    if spark.catalog.tableExists(name) and registered_location(spark, name) != path:
        raise ValueError(f"{name} names a table that is not at {path}")
    folders.create(spark, path)
    with temporary_settings(spark, _large_state_conf):
        return _build_stream_writer(stream_df, target, "append").toTable(
            name, format="parquet", path=path
        )


def publish_summary(
    summary_df: DataFrame,
    target: Target,
    write_batch: Callable[[DataFrame], object] | None = None,
) -> StreamingQuery:
    """Write a small running aggregate in full on each trigger, by default as a table version."""
    write_batch = write_batch or TableWriter(target.path).write
    with temporary_settings(summary_df.sparkSession, _small_state_conf):
        writer = _build_stream_writer(summary_df, target, "complete")
        return writer.foreachBatch(lambda batch_df, _: write_batch(batch_df)).start()


def publish_changes(
    stream_df: DataFrame, target: Target, write_batch: Callable[[DataFrame, int], None]
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch's new and updated rows and its batch ID."""
    with temporary_settings(stream_df.sparkSession, _large_state_conf):
        return (
            _build_stream_writer(stream_df, target, "update")
            .foreachBatch(write_batch)
            .start()
        )


def read_snapshot(spark: SparkSession, name: str) -> DataFrame:
    """Return a batch DataFrame of the rows that a stream has committed to a table so far."""
    spark.catalog.refreshTable(name)
    return spark.read.table(name)


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield the query and stop it on exit, even if the block raises."""
    try:
        yield query
    finally:
        query.stop()


def await_termination(query: StreamingQuery) -> None:
    """Wait for a query to terminate, raising its exception if it fails."""
    with running(query):
        query.awaitTermination()


def _build_stream_writer(
    stream_df: DataFrame, target: Target, mode: str
) -> DataStreamWriter:
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", target.checkpoint
    )
    if target.interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=target.interval)


def _small_state_conf(spark: SparkSession) -> dict[str, str]:
    """Cap shuffle partitions for small state, as each partition commits files on every trigger."""
    return {
        _SHUFFLE_PARTITIONS_KEY: str(
            min(get_shuffle_partitions(spark), _SUMMARY_STATE_PARTITIONS)
        )
    }


def _large_state_conf(spark: SparkSession) -> dict[str, str]:
    """Return defaults for per-row or per-customer state, omitting keys set on the session."""
    defaults = dict(_ROCKSDB_STATE_CONF)
    if is_local_mode(spark):
        defaults[_SHUFFLE_PARTITIONS_KEY] = str(spark.sparkContext.defaultParallelism)
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
