"""Landing-file jobs against brute-force versions and hand-worked cases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import brute as B
from conftest import as_dicts, read_rows
from eventlane.operators import lines as L
from eventlane.operators import packaging as P
from eventlane.plans import replay

LINES = "source string, line_no bigint, value string"


def _objects(n, start=0):
    return [f'{{"id": {i}, "type": "view", "event": {{"ip": "1"}}}}' for i in range(start, start + n)]


def _lines_df(spark, values, source="f"):
    return spark.createDataFrame([(source, i, v) for i, v in enumerate(values)], LINES)


@pytest.mark.parametrize("values,offset,full,tail,after", [
    (_objects(10), 0, 0, 10, 0),
    (_objects(987), 0, 1, 0, 987),
    (_objects(2000), 0, 2, 26, 1974),
    (_objects(2000), 987, 1, 26, 1974),
    (["", "{broken", "42"] + _objects(987), 0, 1, 0, 990),
    (_objects(10), 5000, 0, 0, 5000),
])
def test_packaging_and_resume(spark, values, offset, full, tail, after):
    lines = _lines_df(spark, values)
    state = spark.createDataFrame([("f", str(offset), None)], "source string, state_text string, saved_at timestamp")
    out = P.replay_packages(lines, state)
    released = out["released"]
    assert released.count() == full * 987
    assert out["tail"].count() == tail
    assert out["offsets"].collect()[0]["offset"] == after
    if full:
        per_pkg = released.groupBy("package_id").count().collect()
        assert len(per_pkg) == full and all(r["count"] == 987 for r in per_pkg)
        reqs = out["requests"].collect()
        assert len(reqs) == full


def test_replay_rows_match_brute(spark, mid_dir):
    lines = read_rows(mid_dir, "event_lines")
    state = read_rows(mid_dir, "replay_state")
    got = as_dicts(replay.replay_packages(spark, mid_dir))
    offsets = {}
    for s in state:
        t = (s["state_text"] or "").strip()
        offsets[s["source"]] = int(t) if t.isdigit() else (0 if t == "" else None)
    ok_lines = [r for r in lines if offsets.get(r["source"], 0) is not None]
    pk = B.packages(ok_lines, {k: v for k, v in offsets.items() if v is not None})
    by_pkg = {}
    for s, ln, n, v in pk:
        by_pkg.setdefault((s, n // 987), []).append((ln, v))
    expected = {(s, ln): (n // 987, v) for s, ln, n, v in pk if len(by_pkg[(s, n // 987)]) == 987}
    assert {(r["source"], r["line_no"]) for r in got} == set(expected)
    import json

    ids = {}
    for r in got:
        pno, v = expected[(r["source"], r["line_no"])]
        assert r["package_no"] == pno
        doc = json.loads(r["value"])
        assert doc["package_id"] == r["package_id"]
        assert B.canon({k: x for k, x in doc.items() if k != "package_id"}) == B.canon(
            {k: x for k, x in v.items() if k != "package_id"})
        assert r["event_id"] == B.get_long(v, "id")
        ids.setdefault(r["package_id"], set()).add((r["source"], pno))
    assert all(len(v) == 1 for v in ids.values())


def test_parse_lines_match_brute(spark, small_dir):
    lines = read_rows(small_dir, "event_lines")
    got = {(r["source"], r["line_no"]): r["verdict"] for r in as_dicts(replay.parse_lines(spark, small_dir))}
    assert got == {(r["source"], r["line_no"]): B.verdict(r["value"]) for r in lines}


def test_line_quality_laws(spark, mid_dir):
    lines = read_rows(mid_dir, "event_lines")
    got = {r["source"]: r for r in as_dicts(replay.line_quality_by_source(spark, mid_dir))}
    seen = {}
    for r in sorted(lines, key=lambda x: (x["source"], x["line_no"])):
        src = seen.setdefault(r["source"], {"texts": set(), "rep": 0, "lines": 0, "objects": 0})
        src["lines"] += 1
        if B.verdict(r["value"]) == "object":
            src["objects"] += 1
            if r["value"] in src["texts"]:
                src["rep"] += 1
            src["texts"].add(r["value"])
    for s, e in seen.items():
        g = got[s]
        assert g["lines"] == e["lines"] and g["objects"] == e["objects"] and g["repeated_objects"] == e["rep"]
        assert g["lines"] == g["objects"] + g["blank"] + g["not_object"] + g["malformed"]


def test_complete_packages_and_offsets(spark, mid_dir):
    lines = read_rows(mid_dir, "event_lines")
    pk = B.packages(lines)
    comp = {r["source"]: r for r in as_dicts(replay.complete_packages(spark, mid_dir))}
    commits = as_dicts(replay.commit_offsets(spark, mid_dir))
    for src in {r["source"] for r in lines}:
        objs = [(ln, n) for s, ln, n, _ in pk if s == src]
        full = len(objs) // 987
        c = comp[src]
        assert (c["objects"], c["full_packages"], c["tail_objects"]) == (len(objs), full, len(objs) - 987 * full)
        tail = [ln for ln, n in objs if n >= 987 * full]
        assert c["tail_first_line_no"] == (min(tail) if tail else None)
        mine = sorted((r["package_no"], r["commit_offset"]) for r in commits if r["source"] == src)
        assert mine == [(p, max(ln for ln, n in objs if n // 987 == p) + 1) for p in range(full)]


def test_stamp_package_id(spark, small_dir):
    import json

    got = as_dicts(replay.stamp_package_id(spark, small_dir))
    lines = {(r["source"], r["line_no"]): r["value"] for r in read_rows(small_dir, "event_lines")}
    for r in got:
        orig = json.loads(lines[(r["source"], r["line_no"])])
        doc = json.loads(r["value"])
        assert doc["package_id"] == r["package_id"]
        assert r["key_count"] == len(set(orig) | {"package_id"})
        assert B.canon({k: v for k, v in doc.items() if k != "package_id"}) == B.canon(
            {k: v for k, v in orig.items() if k != "package_id"})


def test_resume_and_offset_errors(spark):
    lines = spark.createDataFrame(
        [("a", i, "x") for i in range(5)] + [("b", i, "y") for i in range(3)] + [("c", i, "z") for i in range(2)], LINES)
    state = spark.createDataFrame(
        [("a", " 3\n", None), ("b", "three", None), ("zz", "1", None)], "source string, state_text string, saved_at timestamp")
    got = sorted((r.source, r.line_no) for r in L.resume_from_offset(lines, state).collect())
    assert got == [("a", 3), ("a", 4), ("c", 0), ("c", 1)]
    assert [r.source for r in L.offset_errors(lines, state).collect()] == ["b"]


def test_numbering_spans_partitions(spark):
    """One source spread over many partitions is still numbered densely."""
    rows = [("hot", i, _objects(1, i)[0]) for i in range(5000)] + [("cold", i, "{}") for i in range(7)]
    df = spark.createDataFrame(rows, LINES).repartition(16)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = P.assign_packages(df).where(F.col("source") == "hot").orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert [r.package_no * 987 + r.pos_in_package for r in got] == list(range(5000))


def test_normalize_field_names(spark):
    # Made-up lines for the test, in the hyphenated spellings of older clients.
    rows = ['{"event":{"user-agent":"ua1","customer-id":7}}', '{"event":{"user_agent":"ua2","customer-id":"8"}}',
            '{"event":{"User-Agent":"x","customer_id":9}}', '{"event":5}']
    objects, _ = L.split_lines(_lines_df(spark, rows))
    from eventlane.operators.decode import normalize_field_names

    got = sorted((r.line_no, r.user_agent, r.customer_id) for r in normalize_field_names(objects).collect())
    assert got == [(0, "ua1", 7), (1, "ua2", None), (2, None, 9)]


def test_odd_tables(spark, data_root):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    lines = read_rows(odd, "event_lines")
    got = {(r["source"], r["line_no"]): r["verdict"] for r in as_dicts(replay.parse_lines(spark, odd))}
    assert got == {(r["source"], r["line_no"]): B.verdict(r["value"]) for r in lines}
