"""Landing files as numbered lines.

The replayer's unit of progress is a 0-based physical line index within a file,
blank and broken lines included.  Spark's text reader splits large files, so
the index is rebuilt from the splits: each split's rows come in file order, the
lines per split are counted (one small row per split), a running sum per file
gives each split's first line number, and a row's position inside its split is
added to that.  No file is ever funnelled through a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlane.session import configure

_LOCAL_BITS = 33


def read_event_lines(spark: SparkSession, path: str) -> DataFrame:
    """Rows (source, line_no, value) for every line of the files under `path`."""
    configure(spark)
    raw = (
        spark.read.text(path)
        .select(
            F.col("value"),
            F.col("_metadata.file_path").alias("source"),
            F.col("_metadata.file_block_start").alias("_block"),
        )
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    # Rows of one split are contiguous in one partition, so the split's first
    # row id and its count place every row.
    splits = raw.groupBy("source", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first_rid")
    )
    before = Window.partitionBy("source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return raw.join(splits.drop("_n"), ["source", "_block"]).select(
        "source",
        (F.col("_start") + F.col("_rid") - F.col("_first_rid")).alias("line_no"),
        "value",
    )
