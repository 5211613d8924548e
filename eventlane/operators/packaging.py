"""Packaging: cut each landing file's object lines into packages of 987.

The replayer reads a file from its saved offset, parses every line, keeps the
JSON objects in line order, stamps each with the current package id and posts
a package as soon as it holds 987 objects, then saves the offset after that
package's last line.  A last, partial package is held back.

Here objects are counted per range of lines; the sums over a file's earlier ranges
number the first object of each range, and a window numbers the others.  So one
huge file is numbered by many tasks; the rest is per-row arithmetic or small aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlane.functions.ids import derived_uuid
from eventlane.functions.json import json_text, long_at
from eventlane.operators.lines import split_lines, with_saved_offsets

# Objects per package, as the replayer posts them.
PACKAGE_SIZE = 987
# Lines of a file that are numbered together.
RANGE_LINES = 1 << 16


def number_objects(objects: DataFrame, size: int = PACKAGE_SIZE) -> DataFrame:
    """Add ordinal `n`, `package_no` and `pos_in_package` per source, in line order."""
    ranged = objects.withColumn("_range", F.floor(F.col("line_no") / RANGE_LINES))
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("source", "_range").count() \
        .select("source", "_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("source", "_range").orderBy("line_no"))
    n = ranged.withColumn("_place", place).join(before, ["source", "_range"]) \
        .withColumn("n", F.col("_before") + F.col("_place") - 1).drop("_range", "_before", "_place")
    return n.withColumn("package_no", F.floor(F.col("n") / size).cast("bigint")).withColumn(
        "pos_in_package", (F.col("n") % size).cast("int")
    )


def assign_packages(lines: DataFrame, size: int = PACKAGE_SIZE) -> DataFrame:
    """One row per object line: source, line_no, package_no, pos_in_package."""
    objects, _ = split_lines(lines)
    return number_objects(objects.select("source", "line_no"), size).select(
        "source", "line_no", "package_no", "pos_in_package"
    )


def package_sizes(numbered: DataFrame) -> DataFrame:
    """Per (source, package_no): objects, first and last line."""
    return numbered.groupBy("source", "package_no").agg(
        F.count(F.lit(1)).alias("objects"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )


def complete_packages(lines: DataFrame, size: int = PACKAGE_SIZE) -> DataFrame:
    """Per source: objects, full packages, the held-back tail and its first line.

    Only counts and one order statistic per source are needed, so this runs on
    per-package aggregates rather than on a per-source window.
    """
    objects, _ = split_lines(lines)
    numbered = number_objects(objects.select("source", "line_no"), size)
    per_source = package_sizes(numbered).groupBy("source").agg(
        F.sum("objects").alias("objects"),
        F.count_if(F.col("objects") == size).alias("full_packages"),
        F.sum(F.when(F.col("objects") < size, F.col("objects")).otherwise(0)).alias("tail_objects"),
        F.min(F.when(F.col("objects") < size, F.col("first_line_no"))).alias("tail_first_line_no"),
    )
    sources = lines.select("source").distinct()
    out = sources.join(per_source, "source", "left")
    return out.select(
        "source",
        F.coalesce("objects", F.lit(0)).cast("bigint").alias("objects"),
        F.coalesce("full_packages", F.lit(0)).cast("bigint").alias("full_packages"),
        F.coalesce("tail_objects", F.lit(0)).cast("bigint").alias("tail_objects"),
        F.col("tail_first_line_no").cast("bigint").alias("tail_first_line_no"),
    )


def commit_offsets(lines: DataFrame, size: int = PACKAGE_SIZE) -> DataFrame:
    """Per full package: first and last line and the offset committed after it."""
    objects, _ = split_lines(lines)
    numbered = number_objects(objects.select("source", "line_no"), size)
    full = package_sizes(numbered).where(F.col("objects") == size)
    return full.select(
        "source", "package_no", "first_line_no", "last_line_no",
        (F.col("last_line_no") + 1).alias("commit_offset"),
    )


def stamp_value(parsed, package_id) -> F.Column:
    """JSON text of an object with `package_id` set, every other key kept once."""
    parsed = F.col(parsed) if isinstance(parsed, str) else parsed
    pid = F.col(package_id) if isinstance(package_id, str) else package_id
    m = parsed.cast("map<string,variant>")
    kept = F.map_filter(m, lambda k, v: k != F.lit("package_id"))
    return F.map_concat(kept, F.create_map(F.lit("package_id"), pid.cast("variant")))


def stamp_package_id(lines: DataFrame, size: int = PACKAGE_SIZE) -> DataFrame:
    """Every object line with package_id set to `source#package_no`."""
    objects, _ = split_lines(lines)
    numbered = number_objects(objects.select("source", "line_no", "parsed"), size)
    pid = F.concat(F.col("source"), F.lit("#"), F.col("package_no").cast("string"))
    stamped = numbered.withColumn("_m", stamp_value("parsed", pid))
    return stamped.select(
        "source",
        "line_no",
        F.variant_get(F.col("_m")["package_id"], "$", "string").alias("package_id"),
        F.size(F.map_keys("_m")).cast("int").alias("key_count"),
        json_text("_m").alias("value"),
    )


def replay_packages(lines: DataFrame, state: DataFrame, run_id: str = "replay",
                    size: int = PACKAGE_SIZE) -> dict[str, DataFrame]:
    """Replay landing files from their saved offsets.

    Returns a dict of DataFrames:
      released -- source, line_no, package_no, package_id, event_id, value for
                  every object in a full package
      rejects  -- source, line_no, value, reason for skipped lines
      tail     -- objects of each source's held-back partial package
      offsets  -- per source the new offset (after the last released package,
                  else the old offset)
      requests -- one collector request per released package
    Package ids derive from (run_id, source, saved offset, package_no), so a
    retried task draws the same ids and another run draws new ones.
    """
    j = with_saved_offsets(lines, state)
    todo = j.where(~F.col("offset_error") & (F.col("line_no") >= F.col("saved_offset")))
    objects, rejects = split_lines(todo.select("source", "line_no", "value", "saved_offset"))
    # A package is full when it lies before the source's last partial one:
    # per-source object counts (one row per file) say that without another
    # pass over the numbered rows.
    per_source = objects.groupBy("source").agg(F.count(F.lit(1)).alias("_source_objects"))
    numbered = number_objects(objects, size).join(per_source, "source")
    full = F.col("package_no") < F.floor(F.col("_source_objects") / size)
    pid = derived_uuid(F.lit(run_id), "source", "saved_offset", "package_no")
    stamped = numbered.withColumn("package_id", pid)
    released = stamped.where(full).select(
        "source",
        "line_no",
        "package_no",
        "package_id",
        long_at("parsed", "id").alias("event_id"),
        json_text(stamp_value("parsed", "package_id")).alias("value"),
    )
    tail = stamped.where(~full).select("source", "line_no", "package_no", "value")
    offsets = next_offsets(lines, state, released)
    requests = package_requests(released)
    return {"released": released, "rejects": rejects, "tail": tail, "offsets": offsets, "requests": requests}


def next_offsets(lines: DataFrame, state: DataFrame, released: DataFrame) -> DataFrame:
    """Per source, the offset after its last released package, else the saved one (null if unreadable)."""
    old = with_saved_offsets(lines.select("source").distinct(), state)
    new = released.groupBy("source").agg((F.max("line_no") + 1).alias("new_offset"))
    return old.join(new, "source", "left").select("source", F.coalesce("new_offset", "saved_offset").alias("offset"))


def package_requests(released: DataFrame) -> DataFrame:
    """One collector request per package: request_id = package_id, body = JSON array in line order.

    A package holds exactly 987 objects, so collecting one is bounded.
    """
    body = released.groupBy("package_id").agg(
        F.array_sort(F.collect_list(F.struct("source", "line_no", "value"))).alias("_items")
    )
    return body.select(
        F.col("package_id").alias("request_id"),
        F.concat(F.lit("["), F.array_join(F.transform("_items", lambda x: x["value"]), ","), F.lit("]")).alias("body"),
    )


def replay_backlog(lines: DataFrame, state: DataFrame, size: int = PACKAGE_SIZE) -> DataFrame:
    """Per source: lines, saved offset, lines and objects still to replay, ready packages."""
    from eventlane.operators.lines import classify_lines

    j = classify_lines(with_saved_offsets(lines, state))
    remaining = F.col("line_no") >= F.col("saved_offset")
    is_object = F.col("verdict") == "object"
    agg = j.groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.first("saved_offset").alias("saved_offset"),
        F.max("offset_error").alias("_err"),
        F.count_if(remaining).alias("_rl"),
        F.count_if(remaining & is_object).alias("_ro"),
    )
    err = F.col("_err")
    return agg.select(
        "source",
        "lines",
        F.col("saved_offset").cast("bigint").alias("saved_offset"),
        F.when(~err, F.col("_rl")).cast("bigint").alias("remaining_lines"),
        F.when(~err, F.col("_ro")).cast("bigint").alias("remaining_objects"),
        F.when(~err, F.floor(F.col("_ro") / size)).cast("bigint").alias("ready_packages"),
    )
