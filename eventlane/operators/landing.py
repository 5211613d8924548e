"""From landing files to the lake in one step: package, check, publish and store.

Each call handles what the landing files hold beyond the last package sent.  Progress, topics, receipts and lake
move on together (see ledger.py): a call that stops anywhere is completed by the next one, without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.functions.ids import derived_uuid
from eventlane.functions.json import at, compute_once, is_object, json_text, long_at, with_parsed_json
from eventlane.functions.time import parse_event_time
from eventlane.operators.collector import MISSING_FIELDS_ERROR, is_valid_event, topic_records
from eventlane.operators.decode import event_columns
from eventlane.operators.ledger import PLANNED, Ledger, add_missing
from eventlane.operators.lines import split_lines
from eventlane.operators.packaging import PACKAGE_SIZE, number_objects, stamp_value
from eventlane.sources.topics import INVALID_TOPIC, RAW_TOPIC, TopicLog, as_text, path_exists

OFFSETS = "source string, offset bigint, packages bigint, run string"


def full_packages(lines: DataFrame, progress: DataFrame, size: int = PACKAGE_SIZE) -> DataFrame:
    """The objects of all packages that are full and not yet sent: source, line_no, package_no, pos, package_id, event_id, element.

    progress: per source the first line that was not sent and the number of packages before it.  element is
    the object's JSON text with its package_id, which is source#package_no.
    """
    # Tables of one row per file are broadcast: a shuffle by file would leave all parsing to as many tasks as there are files.
    todo = lines.join(F.broadcast(progress.select("source", "offset", "packages")), "source", "left") \
        .where(F.col("line_no") >= F.coalesce("offset", F.lit(0)))
    objects, _ = split_lines(todo.select("source", "line_no", "value", F.coalesce("packages", F.lit(0)).alias("sent")))
    full = objects.groupBy("source").agg(F.floor(F.count("*") / size).alias("full"))
    numbered = number_objects(objects, size).join(F.broadcast(full), "source").where(F.col("package_no") < F.col("full"))
    numbered = numbered.withColumn("package_no", F.col("package_no") + F.col("sent"))
    package_id = F.concat("source", F.lit("#"), F.col("package_no").cast("string"))
    return numbered.select("source", "line_no", "package_no", F.col("pos_in_package").alias("pos"), package_id.alias("package_id"),
                           long_at("parsed", "id").alias("event_id"), json_text(stamp_value("parsed", package_id)).alias("element"))


def _checked(packages: DataFrame) -> DataFrame:
    """Packages as collector requests: the verdict on every element, as `request_verdicts` gives it."""
    rows = with_parsed_json(packages.withColumnRenamed("package_id", "request_id"), "element", "parsed")
    valid = is_valid_event("parsed")
    return rows.select("source", "line_no", "package_no", "request_id", "pos", "element", "parsed",
                       F.when(valid, "valid").otherwise("invalid").alias("status"),
                       F.when(~valid, MISSING_FIELDS_ERROR).alias("error"), derived_uuid(F.lit("landing"), "request_id").alias("correlation_id"))


def typed_events(rows: DataFrame, *keep: str) -> DataFrame:
    """Typed event columns of `parsed` events: event_id, type, package_id, the event's fields, event_time, event_date."""
    event = at("parsed", "event")
    rows = compute_once(rows, "_ev", F.when(is_object(event), event))
    rows = rows.select(*keep, long_at("parsed", "id").alias("event_id"), *event_columns("parsed", "_ev"))
    return rows.withColumn("event_time", parse_event_time("timestamp_text")).withColumn("event_date", F.to_date("event_time"))


def land_events(spark: SparkSession, lines: DataFrame, path: str, log: TopicLog | None = None, size: int = PACKAGE_SIZE) -> None:
    """Send all full packages of the landing files that were not sent before.

    lines: source, line_no, value.  Under `path` it keeps `lake` (accepted events, by event_date, ZSTD), `receipts` (one
    per package), `offsets` (per source, after its last sent package) and its ledger.  Accepted events go to
    the raw topic of `log`, others to its dead-letter topic; without a log both are kept at `path`/topics.
    """
    log, ledger = log or TopicLog.parquet(f"{path}/topics"), Ledger(spark, f"{path}/ledger")

    def planned(run: str) -> DataFrame:
        return spark.read.parquet(f"{path}/planned/{run}")

    def stored(name: str, keys: str, again: bool) -> DataFrame | None:
        return spark.read.schema(keys).parquet(f"{path}/{name}") if again and path_exists(spark, f"{path}/{name}") else None

    def plan(run: str) -> None:
        _checked(full_packages(lines, sent_offsets(spark, path), size)).write.parquet(f"{path}/planned/{run}")
        planned(run).groupBy("source").agg((F.max("line_no") + 1).alias("offset"), (F.max("package_no") + 1).alias("packages")) \
            .withColumn("run", F.lit(run)).write.mode("append").parquet(f"{path}/offsets")

    def publish(run: str, again: bool) -> None:
        there = log.read(spark, [RAW_TOPIC, INVALID_TOPIC]) if again and (log.format == "kafka" or path_exists(spark, log.path)) else None
        # The headers name package and position.
        log.append(add_missing(topic_records(planned(run)), there, ["topic", "headers"]))

    def receipts(run: str, again: bool) -> None:
        rows = planned(run).groupBy(F.col("request_id").alias("package_id"), "correlation_id").agg(
            F.count("*").alias("processed_count"), F.count_if(F.col("status") == "valid").alias("valid_count"),
            F.count_if(F.col("status") == "invalid").alias("invalid_count"))
        add_missing(rows, stored("receipts", "package_id string", again), ["package_id"]).write.mode("append").parquet(f"{path}/receipts")

    def lake(run: str, again: bool) -> None:
        rows = typed_events(planned(run).where("status = 'valid'"), "source", "line_no")
        add_missing(rows, stored("lake", "source string, line_no bigint", again), ["source", "line_no"]).write.mode("append").option("compression", "zstd") \
            .partitionBy("event_date").parquet(f"{path}/lake")

    ledger.run(plan, {"topics": publish, "receipts": receipts, "lake": lake})


def sent_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Per source: offset (the line after its last sent package) and packages sent so far."""
    if not path_exists(spark, f"{path}/offsets"):
        return spark.createDataFrame([], OFFSETS).drop("run")
    rows = Ledger(spark, f"{path}/ledger").of_runs(spark.read.schema(OFFSETS).parquet(f"{path}/offsets"), PLANNED)
    return rows.groupBy("source").agg(F.max("offset").alias("offset"), F.max("packages").alias("packages"))


def landed_events(spark: SparkSession, path: str, log: TopicLog | None = None) -> DataFrame:
    """Every sent object, read back from the lake or the dead-letter topic, with its status and main fields."""
    log = log or TopicLog.parquet(f"{path}/topics")
    fields = ["event_id", "type", "customer_id", "product", "event_time", F.col("event_date").cast("date").alias("event_date")]
    letters = log.read(spark, INVALID_TOPIC).select(F.get_json_object(as_text("value"), "$.data").alias("data"))
    rejected = typed_events(with_parsed_json(letters, "data", "parsed"))
    stored = spark.read.schema(rejected.schema).parquet(f"{path}/lake")
    return stored.select("package_id", F.lit("accepted").alias("status"), *fields).unionByName(
        rejected.select("package_id", F.lit("rejected").alias("status"), *fields))
