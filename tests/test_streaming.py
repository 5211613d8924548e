"""Streams and sinks: several micro-batches, restarts, late rows, file limits."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import as_dicts, read_rows
from eventlane.operators import packaging as P
from eventlane.operators.decode import flatten_events
from eventlane.sources.tables import read_table
from eventlane.sources.topics import RAW_TOPIC, TopicLog
from eventlane.streaming import packages as PK
from eventlane.streaming import sinks as K


def _mirror(spark, data_dir, folder, chunks=3, per_file=200):
    """Copy topic records into `folder` in `chunks` appends ordered by record time."""
    recs = read_table(spark, data_dir, "topic_records").orderBy("timestamp", "topic", "partition", "offset")
    rows = recs.collect()
    size = (len(rows) + chunks - 1) // chunks
    for i in range(chunks):
        part = spark.createDataFrame(rows[i * size:(i + 1) * size], recs.schema)
        yield lambda p=part: p.coalesce(1).write.mode("append").option("maxRecordsPerFile", per_file).parquet(folder)


def test_archive_file_limits(spark, small_dir):
    root = tempfile.mkdtemp(prefix="archive-")
    stream = TopicLog.parquet(os.path.join(small_dir, "topic_records.parquet")).read_stream(spark, RAW_TOPIC)
    K.finish(K.archive_records(stream, f"{root}/a", f"{root}/k", fmt="parquet", records_per_file=50))
    files = glob.glob(f"{root}/a/topic=*/partition=*/*.parquet")
    assert files
    for f in files:
        assert pq.ParquetFile(f).metadata.num_rows <= 50
    back = spark.read.parquet(f"{root}/a")
    assert back.count() == read_table(spark, small_dir, "topic_records").where(F.col("topic") == RAW_TOPIC).count()


def test_avro_missing_fails_clearly(spark, small_dir):
    import pytest

    root = tempfile.mkdtemp(prefix="avro-")
    stream = TopicLog.parquet(os.path.join(small_dir, "topic_records.parquet")).read_stream(spark, RAW_TOPIC)
    if K.has_format(spark, "avro"):
        pytest.skip("avro module present")
    with pytest.raises(RuntimeError, match="spark-avro"):
        K.archive_records(stream, f"{root}/a", f"{root}/k")


def test_changelog_state_partitions(spark, small_dir, tmp_path):
    """A stream's state can have fewer partitions than the session's shuffles, which stay as they are."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    log = TopicLog.parquet(os.path.join(small_dir, "topic_records.parquet"))
    counts = log.read_stream(spark, RAW_TOPIC).groupBy("partition").count()
    K.finish(K.write_changelog(counts, f"{tmp_path}/changes", f"{tmp_path}/k", state_partitions=2))
    assert len(glob.glob(f"{tmp_path}/k/state/0/[0-9]*")) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    got = {r.partition: r["count"] for r in K.read_changelog(spark, f"{tmp_path}/changes", ["partition"]).collect()}
    assert got == {r.partition: r["count"] for r in log.read(spark, RAW_TOPIC).groupBy("partition").count().collect()}


def test_package_stream_matches_batch(spark, mid_dir):
    root = tempfile.mkdtemp(prefix="pkgstream-")
    lines = read_table(spark, mid_dir, "event_lines")
    # Arrive in three slices per file, in line order.
    for lo, hi in ((0, 3000), (3000, 9000), (9000, 10**9)):
        lines.where((F.col("line_no") >= lo) & (F.col("line_no") < hi)).write.parquet(f"{root}/in/{lo}")
        s = spark.readStream.schema("source string, line_no bigint, value string") \
            .option("recursiveFileLookup", "true").parquet(f"{root}/in")
        K.finish(PK.package_stream(s, f"{root}/out", f"{root}/k"))
    rows = as_dicts(PK.released_packages(spark, f"{root}/out"))
    got = {(r["source"], r["line_no"]): (r["package_no"], r["event_id"]) for r in rows}
    assert len(got) == len(rows) and len({r["package_id"] for r in rows}) * P.PACKAGE_SIZE == len(rows)
    ends = {}
    for r in rows:
        ends[r["source"]] = max(ends.get(r["source"], 0), r["line_no"] + 1)
    assert {r.source: r.offset for r in PK.committed_offsets(spark, f"{root}/out").collect()} == ends
    empty = spark.createDataFrame([], "source string, state_text string, saved_at timestamp")
    batch = P.replay_packages(lines, empty)["released"]
    expected = {(r["source"], r["line_no"]): (r["package_no"], r["event_id"]) for r in as_dicts(batch)}
    assert got == expected


def test_package_stream_repeats_no_batch(spark, tmp_path, monkeypatch):
    """Stops before a batch is noted, and after it is noted but before the stream knows."""
    lines = spark.range(95).selectExpr("'a' source", "id line_no", """'{"id":' || id || '}' value""")
    stream = lambda: spark.readStream.schema("source string, line_no bigint, value string").parquet(f"{tmp_path}/in")
    note = PK.Ledger.note
    for part, stop in enumerate([lambda *a: 1 / 0, lambda *a: note(*a) or 1 / 0]):
        lines.where(F.floor(F.col("line_no") / 48) == part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        with monkeypatch.context() as m:
            m.setattr(PK.Ledger, "note", stop)
            with pytest.raises(Exception):
                K.finish(PK.package_stream(stream(), f"{tmp_path}/out", f"{tmp_path}/k", 10))
        K.finish(PK.package_stream(stream(), f"{tmp_path}/out", f"{tmp_path}/k", 10))
    rows = PK.released_packages(spark, f"{tmp_path}/out").collect()
    assert sorted((r.line_no, r.package_no, r.event_id) for r in rows) == [(k, k // 10, k) for k in range(90)]


def test_event_lines_from_text_files(spark):
    from eventlane.sources.lines import read_event_lines

    root = tempfile.mkdtemp(prefix="lines-")
    # Made-up landing file: objects, a blank line, a broken line and a scalar.
    lines = [f'{{"id": {i}, "type": "view"}}' if i % 7 else ("" if i % 2 else "{broken") for i in range(3000)] + ["42"]
    with open(f"{root}/export.jsonl", "w") as fh:
        fh.write("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        df = read_event_lines(spark, root)
        assert df.rdd.getNumPartitions() > 1
        got = sorted((r.line_no, r.value) for r in df.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == list(enumerate(lines))


def test_streaming_enrichment(spark, small_dir):
    from eventlane.streaming.enrich import publish_enriched

    root = tempfile.mkdtemp(prefix="enrich-")
    stream = TopicLog.parquet(os.path.join(small_dir, "topic_records.parquet")).read_stream(spark, RAW_TOPIC)
    schemas = read_table(spark, small_dir, "schema_versions")
    K.await_all(publish_enriched(stream, schemas, TopicLog.parquet(f"{root}/out"), f"{root}/q", f"{root}/k"))
    from eventlane.plans import topics

    batch = topics.enrich_publish(spark, small_dir)
    published = spark.read.parquet(f"{root}/out")
    assert published.count() == batch.count()
    docs = published.select(F.get_json_object(F.col("value").cast("string"), "$.metadata.correlation_id").alias("c"),
                            F.get_json_object(F.col("value").cast("string"), "$.package_id").alias("p"))
    assert docs.where(~F.col("c").eqNullSafe(F.col("p"))).count() == 0
    quarantined = spark.read.parquet(f"{root}/q").count()
    raw = read_table(spark, small_dir, "topic_records").where(F.col("topic") == RAW_TOPIC).count()
    assert quarantined + batch.count() == raw
