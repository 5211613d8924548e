"""Packaging landing files that are still growing.

Every micro-batch is numbered by many tasks, like a whole file is (see operators/packaging.py).  From one batch
to the next only two things are kept per file: how far its packages reach, and the objects after them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlane.operators.landing import full_packages
from eventlane.operators.ledger import FINISHED, Ledger
from eventlane.operators.lines import split_lines
from eventlane.operators.packaging import PACKAGE_SIZE
from eventlane.sources.topics import path_exists

TABLES = {
    "packages": "source string, line_no bigint, package_no bigint, package_id string, event_id bigint, value string, run string",
    "sent": "source string, offset bigint, packages bigint, run string",
    "held": "source string, line_no bigint, value string, run string",
}


def _stored(spark: SparkSession, path: str, name: str) -> DataFrame:
    """What the finished batches have stored in a table."""
    if not path_exists(spark, f"{path}/{name}"):
        return spark.createDataFrame([], TABLES[name]).drop("run")
    return Ledger(spark, f"{path}/ledger").of_runs(spark.read.schema(TABLES[name]).parquet(f"{path}/{name}")).drop("run")


def released_packages(spark: SparkSession, path: str) -> DataFrame:
    """All objects released so far: source, line_no, package_no, package_id, event_id, value."""
    return _stored(spark, path, "packages")


def committed_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Per source: offset (the line after its last released package) and the number of its packages."""
    return _stored(spark, path, "sent").groupBy("source").agg(F.max("offset").alias("offset"), F.max("packages").alias("packages"))


def package_stream(lines_stream: DataFrame, path: str, checkpoint: str, size: int = PACKAGE_SIZE) -> StreamingQuery:
    """Release packages of `size` objects under `path` as soon as they are full; each only once, also across restarts.

    lines_stream: source, line_no, value; each source's lines must arrive in line order, in any number of batches.
    """
    spark = lines_stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        ledger = Ledger(spark, f"{path}/ledger")
        if not ledger.steps().where(F.col("run").startswith(f"{batch_id}-")).isEmpty():
            return  # stopped after this batch was finished, before the stream noted it
        run = f"{batch_id}-{uuid.uuid4().hex}"

        def store(rows: DataFrame, name: str) -> None:
            rows.withColumn("run", F.lit(run)).write.mode("append").parquet(f"{path}/{name}")

        batch = batch.persist()
        try:
            before = committed_offsets(spark, path)
            waiting = _stored(spark, path, "held").join(batch.select("source").distinct(), "source", "left_semi")
            store(full_packages(batch.unionByName(waiting), before, size).select(
                "source", "line_no", "package_no", "package_id", "event_id", F.col("element").alias("value")), "packages")
            released = spark.read.schema(TABLES["packages"]).parquet(f"{path}/packages").where(F.col("run") == run)
            store(released.groupBy("source").agg((F.max("line_no") + 1).alias("offset"), (F.max("package_no") + 1).alias("packages")), "sent")
            sent = spark.read.schema(TABLES["sent"]).parquet(f"{path}/sent").where(F.col("run") == run).select("source", "offset")
            objects, _ = split_lines(batch)
            store(objects.join(sent, "source", "left").where(F.col("line_no") >= F.coalesce("offset", F.lit(0)))
                  .select("source", "line_no", "value"), "held")
            ledger.note(run, FINISHED)
        finally:
            batch.unpersist()

    return lines_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
