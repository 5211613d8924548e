"""Landing-file lines: parse verdicts, quality per file, saved offsets.

Verdicts follow Python's json module, which the replayer used: 'blank' (empty
or only white space), 'object' (exactly one JSON object, white space around it
allowed), 'not_object' (exactly one JSON value of another kind) and
'malformed' (anything else: cut lines, single quotes, text after the value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlane.functions.json import line_verdict, with_parsed_json


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add `parsed` (VARIANT, null unless valid JSON) and `verdict` to (source, line_no, value)."""
    parsed = with_parsed_json(lines, "value", "parsed")
    return parsed.withColumn("verdict", line_verdict("value", "parsed"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """One row per line: source, line_no, verdict."""
    return classify_lines(lines).select("source", "line_no", "verdict")


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(objects, rejects): object lines with their parsed value, and the rest with a reason."""
    c = classify_lines(lines)
    objects = c.where(F.col("verdict") == "object").drop("verdict")
    rejects = c.where(F.col("verdict") != "object").select(
        "source", "line_no", "value", F.col("verdict").alias("reason")
    )
    return objects, rejects


def line_quality_by_source(lines: DataFrame) -> DataFrame:
    """Per landing file: lines by verdict, repeated object lines, first and last line.

    A repeated object line is one whose exact text already occurred at a smaller
    line_no of the same file: per (source, text) that is every occurrence but
    the first, so it is a partial aggregation, safe however often a line repeats.
    """
    c = classify_lines(lines).select("source", "line_no", "value", "verdict")
    per_file = c.groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("verdict") == "object").alias("objects"),
        F.count_if(F.col("verdict") == "blank").alias("blank"),
        F.count_if(F.col("verdict") == "not_object").alias("not_object"),
        F.count_if(F.col("verdict") == "malformed").alias("malformed"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )
    repeats = (
        c.where(F.col("verdict") == "object")
        .groupBy("source", F.sha2(F.col("value"), 256).alias("_h"), F.length("value").alias("_len"))
        .agg((F.count(F.lit(1)) - 1).alias("_extra"))
        .groupBy("source")
        .agg(F.sum("_extra").alias("repeated_objects"))
    )
    out = per_file.join(repeats, "source", "left")
    return out.select(
        "source", "lines", "objects", "blank", "not_object", "malformed",
        F.coalesce("repeated_objects", F.lit(0)).cast("bigint").alias("repeated_objects"),
        "first_line_no", "last_line_no",
    )


def saved_offsets(state: DataFrame) -> DataFrame:
    """Per source: `saved_offset` and `offset_error` from replay_state's text.

    Trimmed text that is empty or null means 0; a base-10 non-negative integer
    means that number; anything else is an error (saved_offset null).
    """
    t = F.regexp_replace(F.col("state_text"), "^\\s+|\\s+\\z", "")
    ok_number = t.rlike("^\\+?[0-9]+\\z")
    empty = F.col("state_text").isNull() | (t == "")
    return state.select(
        "source",
        F.when(empty, F.lit(0).cast("bigint")).when(ok_number, F.coalesce(t.try_cast("bigint"), F.lit((1 << 63) - 1))).alias("saved_offset"),
        (~empty & ~ok_number).alias("offset_error"),
        F.col("state_text"),
    )


def with_saved_offsets(lines: DataFrame, state: DataFrame) -> DataFrame:
    """Attach each source's saved offset (0 when no state row) and error flag.

    Replay state holds one row per landing file, a table far smaller than the
    lines; adaptive execution broadcasts it when its measured size allows.
    """
    offs = saved_offsets(state).select("source", "saved_offset", "offset_error")
    j = lines.join(offs, "source", "left")
    return j.withColumn("offset_error", F.coalesce("offset_error", F.lit(False))).withColumn(
        "saved_offset", F.when(~F.col("offset_error"), F.coalesce("saved_offset", F.lit(0)))
    )


def resume_from_offset(lines: DataFrame, state: DataFrame) -> DataFrame:
    """Lines still to replay: line_no >= the source's saved offset; error sources give none."""
    j = with_saved_offsets(lines, state)
    return j.where(~F.col("offset_error") & (F.col("line_no") >= F.col("saved_offset"))).select(
        "source", "line_no", "value"
    )


def offset_errors(lines: DataFrame, state: DataFrame) -> DataFrame:
    """Sources whose saved text is not an integer, with that text."""
    srcs = lines.select("source").distinct()
    return saved_offsets(state).where("offset_error").join(srcs, "source").select("source", "state_text")
