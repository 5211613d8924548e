"""Dead letters driven back, session paths, and landing files with odd line ends."""

from __future__ import annotations

import collections
import json

import pytest

import brute as B
from conftest import as_dicts, read_rows
from eventlane.operators import redrive
from eventlane.operators.ledger import Ledger
from eventlane.plans import analytics, topics
from eventlane.plans.common import raw_events
from eventlane.sources.lines import read_event_lines
from eventlane.sources.topics import INVALID_TOPIC, RAW_TOPIC, TOPIC_SCHEMA, TopicLog

KEYS = ("type", "package_id", "event")


def judged(text):
    """(outcome, repaired, missing, event_id, value) of one dead letter."""
    ok, v = B.loads(text)
    if not ok or not isinstance(v, dict):
        return "kept", False, None, None, None
    names = {}
    for key in KEYS:
        alike = [k for k in v if "".join(c.lower() if c.isascii() else c for c in k) == key]
        if key not in v and len(alike) == 1:
            names[alike[0]] = key
    fixed = {names.get(k, k): x for k, x in v.items()}
    missing = [k for k in KEYS if k not in fixed]
    value = None if missing else B.canon({k: x for k, x in fixed.items() if k != "id"})
    return "kept" if missing else "republished", bool(names), missing, B.get_long(v, "id"), value


def outcomes(df):
    return {(r["partition"], r["offset"]): (r["outcome"], r["repaired"], r["missing"], r["event_id"],
                                            r["value_text"] and B.canon(json.loads(r["value_text"]))) for r in as_dicts(df)}


def test_redrive_matches_brute_force(spark, mid_dir):
    want = {(r["partition"], r["offset"]): judged(None if r["value"] is None else r["value"].decode("utf-8", "replace"))
            for r in read_rows(mid_dir, "topic_records") if r["topic"] == INVALID_TOPIC}
    assert outcomes(topics.redrive_dead_letters(spark, mid_dir)) == want
    assert {w[0] for w in want.values()} == {"kept", "republished"}


def test_redrive_publishes_once(spark, tmp_path):
    # Made-up dead letters with misspelt, doubled and missing keys.
    texts = ['{"Type":1,"package_id":null,"EVENT":{},"id":5}', '{"Type":1,"TYPE":2,"package_id":3,"event":4}', '{"type":1,"event":2}', "[1]", None,
             '{"type":"a","package_id":"b","event":{},"id":"x"}', '{"type":NaN,"package_id":"b","Event":{"Type":1}}'] * 2
    letters = spark.createDataFrame([(None, t and t.encode(), INVALID_TOPIC, k % 2, k, None, 0, None) for k, t in enumerate(texts)], TOPIC_SCHEMA)
    path, log = f"{tmp_path}/x", TopicLog.parquet(f"{tmp_path}/topics")
    redrive.redrive_dead_letters(letters.where("offset < 7"), path, log)
    note = Ledger.note
    with pytest.MonkeyPatch.context() as m:
        m.setattr(Ledger, "note", lambda self, run, step: note(self, run, step) if step == "planned" else 1 / 0)
        with pytest.raises(ZeroDivisionError):  # published, but not noted
            redrive.redrive_dead_letters(letters, path, log)
    for _ in range(2):
        redrive.redrive_dead_letters(letters, path, log)
    assert outcomes(redrive.redriven(spark, path).where("offset <> 6 AND offset <> 13")) == {
        (k % 2, k): judged(t) for k, t in enumerate(texts) if k % 7 != 6}
    sent = log.read(spark, RAW_TOPIC).selectExpr("string(key) key", "string(value) value", "partition").collect()
    assert sorted((r.key, r.partition) for r in sent if r.key) == [('{"id":5}', 5)] * 2 and len(sent) == 6
    assert redrive.redriven(spark, path).count() == len(texts)


def test_session_paths(spark, mid_dir):
    sessions, last, want = [], None, collections.Counter()
    rows = [r for r in as_dicts(raw_events(spark, mid_dir)) if r["customer_id"] is not None and r["event_time"] is not None]
    for r in sorted(rows, key=lambda r: (r["customer_id"], r["event_time"], r["topic"], r["partition"], r["offset"])):
        if not last or last["customer_id"] != r["customer_id"] or (r["event_time"] - last["event_time"]).total_seconds() > 1800:
            sessions.append((r["event_time"].date(), []))
        if "purchase" not in sessions[-1][1]:
            sessions[-1][1].append(r["type"])
        last = r
    for date, path in sessions:
        want[date, tuple(path)] += 1
    got = {(r.session_date, tuple(r.path)): (r.sessions, r.bought, r.rank) for r in analytics.session_funnel_paths(spark, mid_dir).collect()}
    days = collections.defaultdict(list)
    for (date, _), n in want.items():
        days[date].append(n)
    assert got == {(d, p): (n, p[-1] == "purchase", 1 + sum(x > n for x in days[d])) for (d, p), n in want.items()}


def test_line_ends_over_many_splits(spark, tmp_path):
    """Lines end at LF, CR LF or CR, also where a file is split between the two."""
    text = "".join(f"line {k} é" + ("\n", "\r\n", "\r", "\n\n")[k % 4] for k in range(3000))
    (tmp_path / "a.txt").write_bytes(text.encode())
    (tmp_path / "b.txt").write_bytes(b"one\r\n\r\nno end")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "997")
    try:
        got = read_event_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    lines = collections.defaultdict(dict)
    for r in got:
        lines[r.source[-5:]][r.line_no] = r.value
    assert lines == {"a.txt": dict(enumerate(text.replace("\r\n", "\n").replace("\r", "\n").split("\n")[:-1])),
                     "b.txt": dict(enumerate(["one", "", "no end"]))}
