"""Streaming sinks and the drain helper.

- ``start_complete_memory``: a named, queryable table replaced on every micro-batch. Only for
  results already bounded to a few rows (a top-N), since it lives in driver memory.
- ``start_append_table``: an append-only Parquet table with a checkpoint; it resumes after a stop
  without losing or repeating rows.
- ``start_complete_table``: complete-mode results of any size, written per micro-batch to a Parquet
  folder of that batch; ``read_complete_table`` returns the latest committed one.
- ``drain``: run until every available message is processed (``availableNow``), then return. A
  time limit is optional; a stream that exceeds it is stopped and reported as an error.
- ``stream_session``: a session of its own for each stream, with RocksDB state.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortlens.workspace import exists, list_dirs

# State of joins, de-duplication and running aggregates is kept in RocksDB on executor disk rather
# than in the JVM heap. The provider is recorded in a query's checkpoint when it first starts, so a
# restarted query keeps whichever provider it began with.
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def stream_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A session of its own for one stream, with the settings of ``spark`` and RocksDB state.

    A stream copies its session's settings on a thread of its own after it starts; a separate
    session keeps them apart from other streams and queries. State partitions are fixed when a
    stream first starts: ``state_partitions``, or else the session's shuffle partitions.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            own.conf.set(key, value)
    own.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)
    if state_partitions:
        own.conf.set(SHUFFLE_PARTITIONS_CONF, str(state_partitions))
    return own


def drain(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process all input, without a limit unless one is given;
    raise if it fails or exceeds the limit."""
    try:
        finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination() is None
    except Exception:
        query.stop()
        raise
    if not finished:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not drain in {timeout_s} s")
    return query


def start_complete_memory(df: DataFrame, name: str, checkpoint: str) -> StreamingQuery:
    writer = (
        df.writeStream.format("memory")
        .queryName(name)
        .outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    return writer.start()


def start_append_table(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    return writer.start()


def read_append_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The committed rows of an append table (files listed in its sink log only)."""
    return spark.read.schema(schema).parquet(path)


_EPOCH = re.compile(r"^epoch=(\d+)$")


def start_complete_table(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        # A replayed epoch rewrites its own folder, so a retry does not duplicate rows.
        batch.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id:020d}")

    writer = (
        df.writeStream.outputMode("complete")
        .foreachBatch(write_epoch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    return writer.start()


def read_complete_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The result of the latest committed micro-batch of a complete-mode table."""
    epochs = sorted(
        (d for d in list_dirs(spark, path) if _EPOCH.match(d)),
        reverse=True,
    )
    for d in epochs:
        if exists(spark, f"{path}/{d}/_SUCCESS"):
            return spark.read.schema(schema).parquet(f"{path}/{d}")
    return spark.createDataFrame([], schema)
