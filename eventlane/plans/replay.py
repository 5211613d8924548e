"""Jobs over landing files: parsing, packaging, offsets and replay."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.operators import lines as L
from eventlane.operators import packaging as P
from eventlane.operators.decode import normalize_field_names as _normalize
from eventlane.operators.landing import land_events, landed_events
from eventlane.session import scratch_path
from eventlane.sources.tables import read_table
from eventlane.sources.topics import path_exists


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_lines")


def _state(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "replay_state")


def parse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing-file line with its verdict: blank, object, not_object or malformed."""
    return L.parse_lines(_lines(spark, data_dir))


def line_quality_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: lines by verdict and repeated object lines."""
    return L.line_quality_by_source(_lines(spark, data_dir))


def assign_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object lines numbered per file and cut into packages of 987."""
    return P.assign_packages(_lines(spark, data_dir))


def complete_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: full packages and the held-back tail."""
    return P.complete_packages(_lines(spark, data_dir))


def commit_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The resume offset committed after each full package."""
    return P.commit_offsets(_lines(spark, data_dir))


def stamp_package_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object lines with package_id set to source#package_no."""
    return P.stamp_package_id(_lines(spark, data_dir))


def resume_from_offset(spark: SparkSession, data_dir: str, errors: str | None = None) -> DataFrame:
    """Lines at or after each file's saved offset; files with an unreadable one are added to `errors`."""
    lines, state = _lines(spark, data_dir), _state(spark, data_dir)
    L.offset_errors(lines, state).write.mode("append").parquet(errors or scratch_path(spark, "offset_errors"))
    return L.resume_from_offset(lines, state)


def replay_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: saved offset, remaining lines and objects, ready packages."""
    return P.replay_backlog(_lines(spark, data_dir), _state(spark, data_dir))


def replay_packages(spark: SparkSession, data_dir: str, path: str | None = None,
                    lines: DataFrame | None = None) -> DataFrame:
    """Release the full packages after each file's saved offset; returns their rows.

    Adds one folder per run under `path`: released rows, one collector request per package,
    rejected lines and sources with an unreadable offset, each with its reason, and last the new
    offsets.  A later run with the same path starts from these; a run that broke off saved none and
    is done again.  `lines` may come from `read_event_lines`; the default is the table of lines.
    """
    lines = _lines(spark, data_dir) if lines is None else lines
    state = _state(spark, data_dir).select("source", "state_text")
    path = path or scratch_path(spark, "replay")
    if path_exists(spark, f"{path}/offsets"):
        saved = spark.read.parquet(f"{path}/offsets").groupBy("source").agg(F.max("offset").cast("string").alias("state_text"))
        state = state.join(saved, "source", "left_anti").unionByName(saved)
    run = uuid.uuid4().hex
    out = P.replay_packages(lines, state, run)
    out["released"].write.parquet(f"{path}/runs/{run}/released")
    released = spark.read.parquet(f"{path}/runs/{run}/released")
    P.package_requests(released).write.parquet(f"{path}/runs/{run}/requests")
    out["rejects"].write.parquet(f"{path}/runs/{run}/rejects")
    L.offset_errors(lines, state).write.parquet(f"{path}/runs/{run}/offset_errors")
    # A source with an unreadable offset keeps its saved text, and so stays held back.
    P.next_offsets(lines, state, released).where("offset IS NOT NULL").write.mode("append").parquet(f"{path}/offsets")
    return released


def landing_to_lake(spark: SparkSession, data_dir: str, path: str | None = None, lines: DataFrame | None = None) -> DataFrame:
    """Package, check, publish and store the landing files' events; returns every sent object with its status.

    A later call with the same path sends only packages that have become full since.  `lines` may come from
    `read_event_lines`; the default is the table of lines.
    """
    path = path or scratch_path(spark, "landing")
    land_events(spark, _lines(spark, data_dir) if lines is None else lines, path)
    return landed_events(spark, path)


def normalize_field_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object lines with user-agent / customer-id spellings repaired."""
    objects, _ = L.split_lines(_lines(spark, data_dir))
    return _normalize(objects)
