"""Jobs over topic records: browsing, lag, decoding and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlane.operators import decode as D
from eventlane.operators import redrive as R
from eventlane.operators import topics as T
from eventlane.plans.common import raw_events, records, topic_log
from eventlane.session import configure, scratch_path
from eventlane.sources.tables import read_table
from eventlane.sources.topics import RAW_TOPIC, TopicLog
from eventlane.streaming.enrich import publish_enriched
from eventlane.streaming.sinks import await_all


def _schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "schema_versions")


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat, typed analytics row per raw-topic event."""
    return raw_events(spark, data_dir)


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-topic records decoded into nested columns."""
    return D.decode_events(records(spark, data_dir))


def decode_by_schema_id(spark: SparkSession, data_dir: str, schema_id: int = 2) -> DataFrame:
    """Records written under one schema id, with that schema's fields."""
    return D.decode_by_schema_id(records(spark, data_dir), _schemas(spark, data_dir), schema_id)


def evolve_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every value-schema version, read under the newest."""
    return D.evolve_events(records(spark, data_dir), _schemas(spark, data_dir))


def enrich_publish(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Raw events decoded by their header's schema, published as JSON with lineage metadata.

    Publishes under `path`/enriched, puts undecodable records with a reason under `path`/quarantine
    and keeps its progress beside them, so a later call with the same path adds only new records.
    Returns all enriched rows.
    """
    configure(spark)
    path = path or scratch_path(spark, "enrich_publish")
    stream = topic_log(data_dir).read_stream(spark, RAW_TOPIC)
    await_all(publish_enriched(stream, _schemas(spark, data_dir), TopicLog.parquet(f"{path}/enriched"),
                               f"{path}/quarantine", f"{path}/checkpoint"))
    return spark.read.parquet(f"{path}/enriched").drop("key", "value")


def topic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records, bytes, offset and time range."""
    return T.topic_stats(records(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consumer group and partition: end offset minus committed position."""
    return T.consumer_lag(records(spark, data_dir), read_table(spark, data_dir, "consumer_commits"))


def dedupe_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """First delivery of each group of repeated raw records."""
    return T.dedupe_raw_events(records(spark, data_dir))


def schema_version_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: records by header schema id, registered or not."""
    return T.schema_version_mix(records(spark, data_dir), _schemas(spark, data_dir))


def scan_topic(spark: SparkSession, data_dir: str, start: str = "2024-03-10 00:00:00",
               end: str = "2024-03-11 00:00:00") -> DataFrame:
    """Raw-topic records in a record-time range (UTC)."""
    return T.scan_topic(records(spark, data_dir), RAW_TOPIC, start, end)


def redrive_dead_letters(spark: SparkSession, data_dir: str, path: str | None = None, log: TopicLog | None = None) -> DataFrame:
    """Repair the dead letters' keys and publish those that now pass to the raw topic of `log`; returns every outcome.

    A later call with the same path handles only new dead letters.
    """
    path = path or scratch_path(spark, "redrive")
    R.redrive_dead_letters(records(spark, data_dir), path, log or TopicLog.parquet(f"{path}/topics"))
    return R.redriven(spark, path)
