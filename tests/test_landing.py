"""From landing files to the lake: against brute force, in several calls, and stopped anywhere."""

from __future__ import annotations

import collections
import json
import re

import pytest

import brute as B
from conftest import as_dicts, read_rows
from eventlane.operators import landing
from eventlane.operators.ledger import Ledger
from eventlane.plans import replay
from eventlane.sources.topics import INVALID_TOPIC, RAW_TOPIC, TopicLog

LINES = "source string, line_no bigint, value string"


def made_up(n, start=0):
    """Made-up lines: events, every seventh without a type, and broken ones between."""
    rows = []
    for k in range(start, n):
        event = {"id": k, "type": "view", "event": {"customer_id": k % 5, "timestamp": f"2024-03-{k % 9 + 1:02}T00:00:00Z"}}
        if k % 7 == 0:
            del event["type"]
        rows.append(json.dumps(event) if k % 11 else "{broken")
    return rows


def stored(spark, path):
    """All outputs, as sorted rows."""
    log = TopicLog.parquet(f"{path}/topics")
    tables = {"raw": log.read(spark, RAW_TOPIC).selectExpr("string(key)", "string(value)", "partition"),
              "invalid": log.read(spark, INVALID_TOPIC).selectExpr("string(value)"),
              "receipts": spark.read.parquet(f"{path}/receipts"), "lake": spark.read.parquet(f"{path}/lake"),
              "offsets": landing.sent_offsets(spark, path), "events": landing.landed_events(spark, path)}
    return {k: sorted(repr(sorted(r.asDict().items(), key=str)) for r in t.collect()) for k, t in tables.items()}


def table(spark, sources):
    return spark.createDataFrame([(s, k, v) for s, values in sources.items() for k, v in enumerate(values)], LINES).repartition(3)


def test_matches_brute_force(spark, mid_dir):
    got = as_dicts(replay.landing_to_lake(spark, mid_dir))
    want, sizes = [], collections.Counter()
    rows = B.packages(read_rows(mid_dir, "event_lines"))
    for source, _, n, _ in rows:
        sizes[source] += 1
    for source, _, n, value in rows:
        if n // 987 < sizes[source] // 987:
            event = value.get("event")
            time = B.event_time(B.get_str(event, "timestamp"))
            want.append((f"{source}#{n // 987}", "accepted" if {"type", "event"} <= set(value) else "rejected", B.get_long(value, "id"),
                         B.get_str(value, "type"), B.get_long(event, "customer_id"), B.get_long(event, "product"),
                         time and time.replace(tzinfo=None), time and time.date()))
    assert {r["status"] for r in got} == {"accepted", "rejected"}
    assert sorted(map(repr, want)) == sorted(repr(tuple(r.values())) for r in got)


def test_further_lines_continue_the_packages(spark, tmp_path):
    first, whole = {"a": made_up(60), "b": made_up(5)}, {"a": made_up(95), "b": made_up(40), "c": made_up(30)}
    for lines in (first, first, whole, whole):
        landing.land_events(spark, table(spark, lines), f"{tmp_path}/parts", size=10)
    landing.land_events(spark, table(spark, whole), f"{tmp_path}/once", size=10)
    assert stored(spark, f"{tmp_path}/parts") == stored(spark, f"{tmp_path}/once")


@pytest.mark.parametrize("stop", [0, 1, 3])
def test_a_stopped_run_is_completed(spark, tmp_path, monkeypatch, stop):
    """Stops after the plan, the topics or the lake are written, but before this is noted."""
    lines, left = table(spark, {"a": made_up(60)}), [stop]
    note = Ledger.note

    def broken(self, run, step):
        left[0] -= 1
        if left[0] < 0:
            raise KeyboardInterrupt
        note(self, run, step)

    with monkeypatch.context() as m:
        m.setattr(Ledger, "note", broken)
        with pytest.raises(KeyboardInterrupt):
            landing.land_events(spark, lines, f"{tmp_path}/stopped", size=10)
    more = table(spark, {"a": made_up(80)})
    landing.land_events(spark, more, f"{tmp_path}/stopped", size=10)
    landing.land_events(spark, more, f"{tmp_path}/once", size=10)
    assert stored(spark, f"{tmp_path}/stopped") == stored(spark, f"{tmp_path}/once")


def test_nothing_to_send(spark, tmp_path):
    landing.land_events(spark, table(spark, {"a": made_up(5)}), f"{tmp_path}/x", size=10)
    assert landing.landed_events(spark, f"{tmp_path}/x").isEmpty() and landing.sent_offsets(spark, f"{tmp_path}/x").isEmpty()


def test_lines_are_not_dealt_by_file(spark):
    """A few large files must not leave the parsing to as many tasks: no join on the file alone moves its lines."""
    lines = spark.createDataFrame([("a", 0, "{}")], "source string, line_no bigint, value string")
    progress = spark.createDataFrame([], "source string, offset bigint, packages bigint")
    plan = landing.full_packages(lines, progress)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"(SortMerge|ShuffledHash)Join \[source#\d+\]", plan)
