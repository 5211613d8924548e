"""Streaming sinks and the helpers to run a query until it has caught up.

File sinks (Parquet lake, archives) are exactly-once: Spark commits a batch's
files in the sink's log only after writing them, and a restart with the same
checkpoint resumes after the last committed batch.  Topic sinks are
at-least-once, as Kafka's sink is.  Aggregating queries write to a changelog:
every micro-batch appends its updated rows tagged with the batch id, and the
current state is the latest row per key, so the sink stays append-only and
exactly-once while the state lives in Spark's checkpoint.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlane.sources.topics import TopicLog, as_text


def _trigger(writer, interval: str | None, available_now: bool):
    if interval:
        return writer.trigger(processingTime=interval)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def finish(query: StreamingQuery, interval: str | None = None) -> StreamingQuery:
    """Wait until the query has processed everything available, then stop it.

    availableNow queries end by themselves; timed triggers are drained with
    processAllAvailable.  A failure in the query is raised here.
    """
    if interval:
        query.processAllAvailable()
        query.stop()
    else:
        query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
    return query


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for several queries; the first failure of any of them is raised at once."""
    pending = list(queries)
    while pending:
        for q in list(pending):
            exc = q.exception()
            if exc is not None:
                for other in pending:
                    if other is not q and other.isActive:
                        other.stop()
                raise RuntimeError(f"streaming query {q.name or q.id} failed: {exc}")
            if not q.isActive:
                pending.remove(q)
        if pending:
            time.sleep(0.05)


def write_value_lake(stream: DataFrame, path: str, checkpoint: str, interval: str | None = None,
                     available_now: bool = True, **options: str) -> StreamingQuery:
    """Append each record's value, as UTF-8 text, to a Parquet lake folder.

    Object stores are addressed by URI (s3a://bucket/path); their endpoint and
    credentials come from the session's Hadoop settings, not from this code.
    """
    rows = stream.select(as_text("value").alias("value"))
    w = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    w = w.options(**options).outputMode("append")
    return _trigger(w, interval, available_now).start()


def relay_to_topic(stream: DataFrame, log: TopicLog, topic: str, checkpoint: str,
                   interval: str | None = None, available_now: bool = True,
                   partitions: int = 6) -> StreamingQuery:
    """Forward each record's value unchanged to another topic, without key or record time."""
    values = stream.select(as_text("value").alias("value"), "partition")
    if log.format == "kafka":
        w = (values.select("value").writeStream.format("kafka").options(**log.options)
             .option("topic", topic).option("checkpointLocation", checkpoint))
        return _trigger(w, interval, available_now).start()

    def publish(batch: DataFrame, batch_id: int) -> None:
        recs = batch.select(
            F.lit(None).cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
            F.lit(topic).alias("topic"),
            F.pmod(F.col("partition"), F.lit(partitions)).cast("int").alias("partition"),
        )
        log.append(recs)

    w = values.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _trigger(w, interval, available_now).start()


def archive_records(stream: DataFrame, path: str, checkpoint: str, fmt: str = "avro",
                    records_per_file: int = 1000, interval: str | None = None,
                    available_now: bool = True) -> StreamingQuery:
    """Archive records in files of at most `records_per_file`, one folder per topic partition.

    Payloads are kept as text, as a string converter would.  Avro needs Spark's
    avro module on the classpath; asking for it without the module fails here,
    before anything is written, rather than falling back to another format.
    """
    if fmt == "avro":
        require_avro(stream.sparkSession)
    rows = stream.select("topic", "partition", "offset", as_text("value").alias("value"))
    w = (rows.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint)
         .option("maxRecordsPerFile", records_per_file).partitionBy("topic", "partition").outputMode("append"))
    return _trigger(w, interval, available_now).start()


def has_format(spark: SparkSession, fmt: str) -> bool:
    """True when the session can resolve the data source `fmt`."""
    jvm = spark.sparkContext._jvm
    try:
        jvm.org.apache.spark.sql.execution.datasources.DataSource.lookupDataSource(
            fmt, spark._jsparkSession.sessionState().conf())
        return True
    except Exception:
        return False


def require_avro(spark: SparkSession) -> None:
    if not has_format(spark, "avro"):
        raise RuntimeError(
            "Avro output needs the spark-avro module (org.apache.spark:spark-avro); "
            "add it to the session's packages or pass fmt='parquet'"
        )


def write_partitioned_lake(flat_stream: DataFrame, path: str, checkpoint: str, compression: str = "zstd",
                           interval: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Store flattened events in a Parquet lake partitioned by event_date, ZSTD-compressed.

    Events without a readable time land in the null partition; late events are
    written like any other.  Partition values are written as dates, so a read
    filtered on event_date prunes folders.
    """
    w = (flat_stream.writeStream.format("parquet").option("path", path)
         .option("checkpointLocation", checkpoint).option("compression", compression)
         .partitionBy("event_date").outputMode("append"))
    return _trigger(w, interval, available_now).start()


def write_changelog(agg_stream: DataFrame, path: str, checkpoint: str, interval: str | None = None,
                    available_now: bool = True, mode: str = "update",
                    state_partitions: int | None = None) -> StreamingQuery:
    """Append the updated rows of an aggregating stream, tagged with their batch id.

    `mode` is "update" (rows changed by the batch) or "complete" (every row,
    for operators such as session windows that have no update mode).
    `state_partitions` is for streams of many small batches with few groups: every batch
    reads and writes all state partitions, which are otherwise as many as the session's
    shuffle partitions.  A checkpoint keeps the number it began with.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    w = agg_stream.writeStream.outputMode(mode).foreachBatch(append).option("checkpointLocation", checkpoint)
    w = _trigger(w, interval, available_now)
    if state_partitions is None:
        return w.start()
    # A query takes over the session's settings as it starts.
    conf = agg_stream.sparkSession.conf
    before = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", state_partitions)
    try:
        return w.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", before)


def read_changelog(spark: SparkSession, path: str, keys: list[str], schema=None, complete: bool = False) -> DataFrame:
    """The current state of a changelog: for each key, its row from the latest batch.

    For a changelog written in complete mode the latest batch alone is the
    state (keys can disappear, e.g. when session windows merge).
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    log = reader.parquet(path)
    if complete:
        last = log.agg(F.max("_batch_id")).first()[0]
        return log.where(F.col("_batch_id") == last).drop("_batch_id")
    values = [c for c in log.columns if c not in keys and c != "_batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch_id").alias("_row"))
    return latest.select(*keys, "_row.*")
