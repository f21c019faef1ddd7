"""Streaming: topic transports, load marks, sinks and the drain helper."""

from cohortlens.streaming.marks import LoadMarks
from cohortlens.streaming.sinks import (
    drain,
    read_append_table,
    read_complete_table,
    start_append_table,
    start_complete_memory,
    start_complete_table,
    stream_session,
)
from cohortlens.streaming.topics import FileTopics, KafkaTopics

__all__ = [
    "FileTopics",
    "KafkaTopics",
    "LoadMarks",
    "drain",
    "read_append_table",
    "read_complete_table",
    "start_append_table",
    "start_complete_memory",
    "start_complete_table",
    "stream_session",
]
