"""Topic transports: Kafka, or directories of JSON-lines files.

Both carry one ``value`` column per message and offer the same calls, so every job runs on either:

- ``publish(messages, topic, replace=...)`` appends messages (or replaces the topic's content);
- ``read(topic)`` returns all current messages as a batch DataFrame;
- ``subscribe(topic, ...)`` returns a streaming DataFrame starting from the earliest message.

The file transport is exactly-once: Spark's file committer makes a publish all-or-nothing, and a
replacing publish removes a failed attempt's partial output. Spark's Kafka sink is at-least-once,
so a retried publish can repeat messages there; ``replace`` is not available on Kafka.
"""

from __future__ import annotations

import copy

from pyspark.sql import DataFrame, SparkSession

from cohortlens.workspace import make_dirs


class FileTopics:
    """Topics stored as folders of JSON-lines text files under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def in_session(self, spark: SparkSession):
        """The same topics, read through another session."""
        other = copy.copy(self)
        other.spark = spark
        return other

    def path(self, topic: str) -> str:
        return f"{self.root}/{topic}"

    def publish(self, messages: DataFrame, topic: str, *, replace: bool = False) -> None:
        messages.select("value").write.mode("overwrite" if replace else "append").text(
            self.path(topic)
        )

    def read(self, topic: str) -> DataFrame:
        make_dirs(self.spark, self.path(topic))
        return self.spark.read.text(self.path(topic))

    def subscribe(
        self,
        topic: str,
        *,
        max_files_per_trigger: int | None = None,
        fail_on_data_loss: bool = False,
    ) -> DataFrame:
        """Stream the topic from its first message. Files deleted underneath the stream are
        skipped unless ``fail_on_data_loss``."""
        make_dirs(self.spark, self.path(topic))
        reader = (
            self.spark.readStream.format("text")
            .option("ignoreMissingFiles", str(not fail_on_data_loss).lower())
            # By default, files older than a week are skipped; a copied topic keeps its old dates.
            .option("maxFileAge", "36500d")
        )
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        return reader.load(self.path(topic))


class KafkaTopics:
    """Topics on a Kafka cluster, through Spark's Kafka connector.

    Needs the ``spark-sql-kafka-0-10`` package on the session's classpath. ``min_partitions``
    splits a topic with few partitions into more Spark tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        *,
        min_partitions: int | None = None,
        options: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.bootstrap_servers = bootstrap_servers
        self.min_partitions = min_partitions
        self.options = dict(options or {})

    def in_session(self, spark: SparkSession):
        """The same topics, read through another session."""
        other = copy.copy(self)
        other.spark = spark
        return other

    def _common(self) -> dict[str, str]:
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}
        if self.min_partitions:
            opts["minPartitions"] = str(self.min_partitions)
        return opts

    def publish(self, messages: DataFrame, topic: str, *, replace: bool = False) -> None:
        if replace:
            raise ValueError("Kafka topics are append-only; replace is not available")
        (
            messages.select("value")
            .write.format("kafka")
            .options(**{"kafka.bootstrap.servers": self.bootstrap_servers, **self.options})
            .option("topic", topic)
            .save()
        )

    def read(self, topic: str) -> DataFrame:
        return (
            self.spark.read.format("kafka")
            .options(**self._common())
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load()
            .selectExpr("CAST(value AS STRING) AS value")
        )

    def subscribe(
        self,
        topic: str,
        *,
        max_offsets_per_trigger: int | None = None,
        fail_on_data_loss: bool = False,
    ) -> DataFrame:
        """Stream the topic from its first message, at most ``max_offsets_per_trigger`` messages a
        micro-batch."""
        reader = (
            self.spark.readStream.format("kafka")
            .options(**kafka_options(self, topic))
            .option("failOnDataLoss", str(fail_on_data_loss).lower())
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
        return reader.load().selectExpr("CAST(value AS STRING) AS value")


def kafka_options(topics: KafkaTopics, topic: str) -> dict[str, str]:
    """The reader options of a Kafka subscription."""
    return {**topics._common(), "subscribe": topic, "startingOffsets": "earliest"}
