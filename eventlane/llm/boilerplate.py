"""Boilerplate lines by how many distinct sites carry them.

Every line is hashed and each hash gets a HyperLogLog sketch of its sites, merged by aggregation, so
a line on every page costs one small sketch per task.  Lines clearly below the limit stay, lines
clearly above go, and those within the sketch's error of the limit get an exact distinct count.

A text that many sites copy whole is no boilerplate, so a line must also be in that many distinct texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlane.operators.joins import split_by_keys
from eventlane.session import materialize, settle

SKETCH_BITS = 10
# Three standard errors of a sketch with 2**10 registers.
MARGIN = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)


def _line(text: Column) -> Column:
    """A line's identity: case and outer white space do not matter; null for a line without a word."""
    return F.nullif(F.lower(F.trim(F.regexp_replace(text, r"[\x09-\x0D]", " "))), F.lit(""))


def spread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """The `line` hashes found on at least `min_sites` distinct sites and in as many distinct texts.

    lines: line, source, whole (the hash of the text that the line is from).
    """
    known = lines.where(F.col("source").isNotNull())
    counted = known.groupBy("line").agg(F.count("*").alias("rows"), *[
        F.hll_sketch_agg(c, F.lit(SKETCH_BITS)).alias(c) for c in ("source", "whole")])
    # A line with fewer rows than min_sites cannot reach it; its sketches are not read.
    counted = counted.where(F.col("rows") >= min_sites).select("line", *[F.hll_sketch_estimate(c).alias(c) for c in ("source", "whole")])
    low, high = min_sites * (1 - MARGIN), min_sites * (1 + MARGIN)
    counted = materialize(counted.where((F.col("source") >= low) & (F.col("whole") >= low)), "line-counts")

    def reached(what: str) -> DataFrame:
        near = counted.where(F.col(what) <= high).select("line")
        exact = known.join(near, "line").select("line", what).distinct().groupBy("line").count()
        return counted.where(F.col(what) > high).select("line").unionByName(exact.where(F.col("count") >= min_sites).select("line"))

    return reached("source").join(reached("whole"), "line")


def _found_lines(docs: DataFrame, min_sites: int) -> DataFrame:
    """For every document with lines to remove: doc_id, and their numbers as `_gone`."""
    key = F.xxhash64(_line(F.col("line")))
    whole = F.xxhash64(F.lower(F.regexp_replace("text", r"[\x09-\x0D ]+", "")))
    lines = docs.select("doc_id", "source", "text", whole.alias("whole")) \
        .select("doc_id", "source", "whole", F.posexplode(F.split("text", "\n")).alias("line_no", "line")) \
        .where(_line(F.col("line")).isNotNull()) \
        .select("doc_id", "source", "whole", "line_no", key.alias("line"))
    lines = materialize(lines, "lines")
    spread = materialize(spread_lines(lines, min_sites), "spread")
    return lines.join(spread, "line").select("doc_id", "line_no").distinct().groupBy("doc_id").agg(
        F.collect_list("line_no").alias("_gone"))


def remove_boilerplate(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """Documents without the lines that at least `min_sites` distinct sources carry.

    Returns all columns of docs with the new text, then n_lines and n_removed, which replace columns of
    these names.  Lines are compared whole, without regard to case and outer white space; lines without a
    word are left in place.  They must also be in `min_sites` distinct texts, where copies of a text that
    differ in case and white space alone count once, so a document does not lose its lines to its own
    copies.  Rows with a null source do not count as a site but are cleaned too, unless their doc_id is null.
    Repeated rows are cleaned alike.  A text of such lines alone becomes empty; a null text stays null.
    """
    found = settle(docs.sparkSession, "spread-lines", lambda: _found_lines(docs, min_sites))
    docs = docs.drop("n_lines", "n_removed")
    absent, possible = split_by_keys(docs, found, "doc_id")
    parts, gone = F.split("text", "\n"), F.col("_gone")
    kept = F.array_join(F.filter(parts, lambda _, k: ~F.array_contains(gone, k)), "\n")
    text = F.when(gone.isNotNull(), kept).otherwise(F.col("text")).alias("text")
    return absent.withColumn("_gone", F.lit(None).cast("array<int>")).unionByName(possible.join(found, "doc_id", "left")).select(
        *[text if c == "text" else F.col(c) for c in docs.columns],
        F.coalesce(F.size(parts), F.lit(0)).alias("n_lines"), F.when(gone.isNotNull(), F.size(gone)).otherwise(0).alias("n_removed"))
