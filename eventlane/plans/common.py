"""Shared table loaders for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlane.operators.decode import flatten_events
from eventlane.sources.tables import read_table, table_path
from eventlane.sources.topics import TopicLog


def topic_log(data_dir: str) -> TopicLog:
    """The topic records table of a data folder, as an offline topic log."""
    return TopicLog.parquet(table_path(data_dir, "topic_records"))


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat, typed raw-topic events (see operators.decode.flatten_events)."""
    return flatten_events(records(spark, data_dir))
