"""Merging the small files that a stream leaves in a lake.

The stream's own files are listed in its commit log, so they are neither changed nor deleted.  Merged files
stand beside the lake, in <path>_merged, with the names of the files they replace, and `read_merged` reads each row from
one of the two.  A merge counts once it is complete.  The stream can go on at any time; what it
adds is read as it is until the next merge.  Replaced files are listed by `replaced_files` and can be
deleted once no reader of the lake's plain folder is left.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.operators.ledger import FINISHED, Ledger
from eventlane.session import materialize
from eventlane.sources.topics import path_exists

TARGET = 128 << 20
PARTITION = "event_date"


def _merged(path: str) -> str:
    return f"{path.rstrip('/')}_merged"


def _name(file: str) -> str:
    """A file's folder and name; both are unique together, while URIs of one file can differ in their slashes."""
    return "/".join(file.split("/")[-2:])


def replaced_files(spark: SparkSession, path: str) -> DataFrame:
    """The files whose rows were merged into others: file."""
    if not path_exists(spark, f"{_merged(path)}/replaced"):
        return spark.createDataFrame([], "file string")
    rows = spark.read.schema("file string, run string").parquet(f"{_merged(path)}/replaced")
    return Ledger(spark, f"{_merged(path)}/ledger").of_runs(rows).select("file")


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a lake, each from the merged file that holds it or else from the stream's own, with `_file` and `_size` of it."""
    gone = {_name(r.file) for r in replaced_files(spark, path).collect()}  # names alone, as Spark's own file index holds them
    lake = spark.read.parquet(path)
    schema = lake.schema
    parts = [(path, [f for f in lake.inputFiles() if _name(f) not in gone])]
    if path_exists(spark, f"{_merged(path)}/files"):
        runs = [r.run for r in Ledger(spark, f"{_merged(path)}/ledger").steps().select("run").distinct().collect()]
        for base in (f"{_merged(path)}/files/{run}" for run in runs):
            parts.append((base, [f for f in spark.read.schema(schema).parquet(base).inputFiles() if _name(f) not in gone]))
    rows = [spark.read.schema(schema).option("basePath", base).parquet(*files)
            .select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_size"))
            for base, files in parts if files]
    out = rows[0] if rows else lake.select("*", F.lit("").alias("_file"), F.lit(0).cast("long").alias("_size"))
    for more in rows[1:]:
        out = out.unionByName(more)
    return out


def compact_lake(spark: SparkSession, path: str, target: int = TARGET) -> DataFrame:
    """Merge the files of every event date that has more of them than its data needs at `target` bytes a file.

    Returns one row per event date: rows, first_arrival and last_arrival as they are read afterwards, and the number of
    files that hold them before and after.  A call that stops midway changes nothing, and one without need does nothing.
    """
    rows, run = read_merged(spark, path), uuid.uuid4().hex
    same = F.col(PARTITION).eqNullSafe(F.col("_date"))
    files = materialize(rows.groupBy(F.col(PARTITION).alias("_date"), F.col("_file").alias("file")).agg(F.max("_size").alias("size")), "lake-files")
    # One row per day.
    dates = F.broadcast(materialize(files.groupBy("_date").agg(
        F.count("*").alias("files_before"), F.greatest(F.lit(1), F.ceil(F.sum("size") / target)).alias("needed")), "lake-dates"))
    due = dates.where("files_before > needed")
    if not due.isEmpty():
        spread = F.pmod(F.xxhash64("topic", "partition", "offset"), "needed")
        rows.join(F.broadcast(due), same).withColumn("_part", spread).repartition(PARTITION, "_part").select(
            *[c for c in rows.columns if c not in ("_file", "_size")]) \
            .write.option("compression", "zstd").partitionBy(PARTITION).parquet(f"{_merged(path)}/files/{run}")
        files.alias("f").join(F.broadcast(due.alias("d")), F.col("f._date").eqNullSafe(F.col("d._date"))).select("file", F.lit(run).alias("run")) \
            .write.mode("append").parquet(f"{_merged(path)}/replaced")
        Ledger(spark, f"{_merged(path)}/ledger").note(run, FINISHED)
    after = read_merged(spark, path).groupBy(PARTITION, "_file").agg(
        F.count("*").alias("rows"), F.min("broker_time").alias("first"), F.max("broker_time").alias("last")).groupBy(PARTITION).agg(
        F.sum("rows").alias("rows"), F.min("first").alias("first_arrival"), F.max("last").alias("last_arrival"), F.count("*").alias("files_after"))
    return after.join(dates, same).select(PARTITION, "rows", "first_arrival", "last_arrival", "files_before", "files_after")
