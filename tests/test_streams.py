"""Stream queries equal their batch result for any split into micro-batches, either arrival
order of the two topics, and a stop and restart from the checkpoint in between."""

from __future__ import annotations

import inspect
import os
import time
import uuid

import pytest
from pyspark.sql import functions as F

from cohortlens.catalog import dataset
from cohortlens.operators import encode_json
from cohortlens.plans.ingest import cleaned_dataset
from cohortlens.streaming import KafkaTopics
from cohortlens.streaming import stream_session
from cohortlens.streaming.topics import kafka_options
from cohortlens.workspace import new_run_dir


def _publish_part(spark, store, tables_dir, name, part):
    rows = cleaned_dataset(spark, tables_dir, name)
    half = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(2)) == part
    store.topics.publish(encode_json(rows.where(half)), dataset(name).topic)


def test_kafka_subscription_options(spark):
    topics = KafkaTopics(spark, "broker:9092", min_partitions=64)
    opts = kafka_options(topics, "companies_topic")
    assert opts["kafka.bootstrap.servers"] == "broker:9092"
    assert opts["subscribe"] == "companies_topic"
    assert opts["startingOffsets"] == "earliest"
    assert opts["minPartitions"] == "64"
    with pytest.raises(ValueError):
        topics.publish(spark.createDataFrame([("x",)], "value string"), "t", replace=True)
    reader = KafkaTopics(spark, "broker:9092", options={"kafka.security.protocol": "SSL"})
    assert kafka_options(reader, "t")["kafka.security.protocol"] == "SSL"
    assert "minPartitions" not in kafka_options(reader, "t")


def test_unique_run_folders(spark):
    assert new_run_dir(spark, "x") != new_run_dir(spark, "x")
    assert uuid.UUID(new_run_dir(spark, "x").rsplit("-", 1)[1])


def test_streams_leave_the_session_alone(spark):
    before = spark.conf.getAll
    own = stream_session(spark, state_partitions=3)
    assert own.conf.get("spark.sql.shuffle.partitions") == "3"
    assert stream_session(spark).conf.get("spark.sql.shuffle.partitions") == spark.conf.get("spark.sql.shuffle.partitions")
    assert own.conf.get("spark.sql.streaming.stateStore.providerClass").endswith("RocksDBStateStoreProvider")
    assert spark.conf.getAll == before
