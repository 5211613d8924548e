"""Topic logs: the raw, dead-letter, latest, enriched and unique-users topics.

In production a topic lives in Kafka and is read with Spark's `kafka` source.
Offline (tests, backfills from an export) it is a folder or file of Parquet
records with the Kafka source's columns.  `TopicLog` hides the difference, so
every operator takes a DataFrame with these columns whatever the storage:

    key binary, value binary, topic string, partition int, offset bigint,
    timestamp timestamp, timestampType int, headers array<struct<key, value>>
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from eventlane.session import configure

# Topic names used by the pipeline.
RAW_TOPIC = "web.clickstream.raw.events"
INVALID_TOPIC = "web.clickstream.invalid.events"
LATEST_TOPIC = "web.clickstream.latest.events"
UNIQUE_USERS_TOPIC = "web.clickstream.unique.users"
ENRICHED_TOPIC = "web.clickstream.enriched.events"

# Partitions per topic.
DEFAULT_PARTITIONS = 6

HEADER_TYPE = ArrayType(StructType([StructField("key", StringType()), StructField("value", BinaryType())]))

TOPIC_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
        StructField("headers", HEADER_TYPE),
    ]
)


def as_text(c) -> Column:
    """Record bytes as UTF-8 text; invalid bytes become U+FFFD, null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.make_valid_utf8(c.cast("string"))


def header_text(name: str, headers="headers") -> Column:
    """Text of the first header with the given key, or null."""
    h = F.col(headers) if isinstance(headers, str) else headers
    found = F.filter(h, lambda x: x["key"] == F.lit(name))
    return as_text(F.get(found, 0)["value"])


def header_int(name: str, headers="headers") -> Column:
    """First header with the given key, read as decimal text; null if absent or not an integer."""
    t = F.trim(header_text(name, headers))
    return F.when(t.rlike("^[+-]?[0-9]+\\z"), t.try_cast("int"))


@dataclass(frozen=True)
class TopicLog:
    """Where topic records are stored and how to read them.

    format  -- "kafka" for a broker, "parquet" for an offline record folder
    path    -- folder (or single file) of Parquet records, for "parquet"
    options -- source options, e.g. kafka.bootstrap.servers
    """

    format: str = "parquet"
    path: str | None = None
    options: dict = field(default_factory=dict)

    @classmethod
    def kafka(cls, bootstrap_servers: str, **options: str) -> "TopicLog":
        opts = {"kafka.bootstrap.servers": bootstrap_servers}
        opts.update(options)
        return cls("kafka", None, opts)

    @classmethod
    def parquet(cls, path: str) -> "TopicLog":
        return cls("parquet", path, {})

    def read(self, spark: SparkSession, topics=None, **options: str) -> DataFrame:
        """All records of the named topics (all topics when None), as a batch."""
        configure(spark)
        topics = [topics] if isinstance(topics, str) else topics
        if self.format == "kafka":
            opts = dict(self.options)
            opts.setdefault("startingOffsets", "earliest")
            opts.setdefault("includeHeaders", "true")
            opts.update(options)
            if topics:
                opts["subscribe"] = ",".join(topics)
            return spark.read.format("kafka").options(**opts).load()
        df = spark.read.options(**options).parquet(self.path)
        return df.where(F.col("topic").isin(topics)) if topics else df

    def read_stream(self, spark: SparkSession, topics=None, **options: str) -> DataFrame:
        """The named topics as an unbounded stream, from the earliest record."""
        configure(spark)
        topics = [topics] if isinstance(topics, str) else topics
        if self.format == "kafka":
            opts = dict(self.options)
            opts.setdefault("startingOffsets", "earliest")
            opts.setdefault("includeHeaders", "true")
            opts.update(options)
            if topics:
                opts["subscribe"] = ",".join(topics)
            return spark.readStream.format("kafka").options(**opts).load()
        folder, extra = stream_location(spark, self.path)
        extra.update(options)
        df = spark.readStream.schema(TOPIC_SCHEMA).options(**extra).parquet(folder)
        return df.where(F.col("topic").isin(topics)) if topics else df

    def append(self, records: DataFrame, records_per_file: int | None = None) -> None:
        """Publish records (a batch DataFrame with topic, partition, key, value).

        Kafka assigns offsets itself.  Offline, offsets continue after the log's
        current end per topic partition: increasing and unique, possibly with
        gaps, as in a compacted or transactional Kafka log.
        """
        if self.format == "kafka":
            (records.select("topic", "partition", "key", "value", *_optional(records, "headers"))
             .write.format("kafka").options(**self.options).save())
            return
        spark = records.sparkSession
        recs = records
        for name, default in (("timestamp", F.current_timestamp()), ("timestampType", F.lit(0)),
                              ("headers", F.lit(None).cast(HEADER_TYPE))):
            if name not in recs.columns:
                recs = recs.withColumn(name, default)
        ends = None
        if path_exists(spark, self.path):
            ends = (spark.read.parquet(self.path).groupBy("topic", "partition")
                    .agg((F.max("offset") + 1).alias("_base")))
        recs = recs.withColumn("_seq", F.monotonically_increasing_id())
        if ends is not None:
            recs = recs.join(ends, ["topic", "partition"], "left")
        else:
            recs = recs.withColumn("_base", F.lit(None).cast("bigint"))
        out = recs.select(
            F.col("key").cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
            "topic",
            F.col("partition").cast("int").alias("partition"),
            (F.coalesce("_base", F.lit(0)) + F.col("_seq")).alias("offset"),
            F.col("timestamp").cast("timestamp").alias("timestamp"),
            F.col("timestampType").cast("int").alias("timestampType"),
            F.col("headers").cast(HEADER_TYPE).alias("headers"),
        )
        writer = out.write.mode("append")
        if records_per_file:
            writer = writer.option("maxRecordsPerFile", records_per_file)
        writer.parquet(self.path)


def _optional(df: DataFrame, name: str) -> list[str]:
    return [name] if name in df.columns else []


def stream_location(spark: SparkSession, path: str) -> tuple[str, dict]:
    """What a streaming file source reads for a file or a folder of files: a folder, and a glob filter for a single file.

    The folder's last letter is written as a pattern.  A restarted stream lists the files of its
    last batch again, and only for a pattern may these lie outside the folder it reads now.
    """
    path, extra = path.rstrip("/"), {}
    if _is_file(spark, path):
        path, _, extra["pathGlobFilter"] = path.rpartition("/")
    return f"{path[:-1]}[{path[-1]}]", extra


def _is_file(spark: SparkSession, path: str) -> bool:
    """True when the path names one file (on any Hadoop file system, object stores included)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path names a file or folder (on any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
