"""Jobs that publish: what they write agrees with what they return, and a second run goes on."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from eventlane.plans import replay, topics
from eventlane.sources.topics import RAW_TOPIC


def test_a_second_replay_starts_where_the_first_ended(spark, mid_dir, tmp_path):
    path = str(tmp_path / "replay")
    first = replay.replay_packages(spark, mid_dir, path)
    packages = first.select("package_id").distinct().count()
    assert packages and first.count() == 987 * packages
    assert spark.read.parquet(f"{path}/runs/*/requests").count() == packages
    assert replay.replay_packages(spark, mid_dir, path).count() == 0
    ends = first.groupBy("source").agg((F.max("line_no") + 1).alias("end")).join(spark.read.parquet(f"{path}/offsets"), "source")
    assert ends.where("end <> offset").isEmpty()


def test_published_and_quarantined_records_are_the_input(spark, small_dir, tmp_path):
    path = str(tmp_path / "enrich")
    n = topics.enrich_publish(spark, small_dir, path).count()
    assert topics.enrich_publish(spark, small_dir, path).count() == n
    raw = spark.read.parquet(f"{small_dir}/topic_records.parquet").where(F.col("topic") == RAW_TOPIC).count()
    assert n and n + spark.read.parquet(f"{path}/quarantine").count() == raw
