"""Web archives: round trip, equal files on every run, damaged and repeated work."""

from __future__ import annotations

import gzip
import hashlib
import random

import pytest

from eventlane.llm import web_archive

SCHEMA = "page_id bigint, url string, html string, digest string, shard string"


@pytest.fixture(scope="module")
def rows():
    """Made-up pages: copies, payloads around the least size, odd URLs, nulls and a repeated row."""
    rng = random.Random(1)
    bodies = [f"<p>{'é' * rng.randrange(60, 3000)}{k}</p>" for k in range(40)] + ["", None, "x" * 99, "x" * 100, "\r\n\r\nWARC/1.1"]
    out = [(k * 7 - 20, rng.choice([None, "http://a b/\r\nx?é", "https://x.org/%20"]), rng.choice(bodies)) for k in range(300)]
    return [*out, (None, "u", bodies[0]), (None, None, None), out[5], (5000, "u", "y" * 300000)]


def written(spark, rows, path, parts=3):
    pages = spark.createDataFrame([(*r, "d", "s") for r in rows], SCHEMA).repartition(parts)
    manifest = web_archive.write_archive(pages, path, shard_bytes=20000, file_bytes=3000)
    return {r.name: (r.sha256, r.bytes) for r in manifest.collect()}


def test_round_trip(spark, rows, tmp_path):
    first = {}
    for page, _, html in rows:
        if page is not None and len((html or "").encode()) >= 100:
            first[html] = min(first.get(html, page), page)
    want = []
    for page, _, html in rows:
        data = (html or "").encode()
        revisit = first.get(html, page) != page
        want.append((page, "revisit" if revisit else "response", first[html] if revisit else None, len(data),
                     hashlib.sha256(data).hexdigest(), None if revisit else html or ""))
    files = written(spark, rows, f"{tmp_path}/a")
    got = web_archive.read_archive(spark, f"file://{tmp_path}/a").drop("url").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert {r[1] for r in want} == {"revisit", "response"}
    # However the pages are dealt out, the files are the same, and nothing else is left.
    assert files == written(spark, rows, f"{tmp_path}/b", 7) and len({name[:12] for name in files}) > 5
    assert {p.name for p in tmp_path.glob("a/*.gz")} == set(files) and not list(tmp_path.glob("a/temporary-*"))
    assert all(hashlib.sha256((tmp_path / "a" / name).read_bytes()).hexdigest() == x and n < 3000 + 400000 for name, (x, n) in files.items())


def test_records_follow_the_format(spark, rows, tmp_path):
    for name in written(spark, rows[:50], f"{tmp_path}/a"):
        data, at = gzip.decompress((tmp_path / "a" / name).read_bytes()), 0
        while at < len(data):
            head, _, _ = data[at:].partition(b"\r\n\r\n")
            lines = head.split(b"\r\n")
            fields = dict(line.split(b": ", 1) for line in lines[1:])
            assert lines[0] == b"WARC/1.1" and {b"WARC-Type", b"WARC-Record-ID", b"WARC-Date"} <= set(fields)
            at += len(head) + 4 + int(fields[b"Content-Length"])
            assert data[at : at + 4] == b"\r\n\r\n"
            at += 4


def test_damaged_archive(spark, tmp_path):
    name, = written(spark, [(1, "u", "a page")], f"{tmp_path}/a")  # made-up damage follows
    file = tmp_path / "a" / name
    file.write_bytes(web_archive.record({"WARC-Type": "response", "WARC-Record-ID": "<x>", "WARC-Payload-Digest": "sha256:00"}, b"HTTP\r\n\r\nother"))
    with pytest.raises(Exception, match="does not match its digest"):
        web_archive.read_archive(spark, f"{tmp_path}/a").collect()


def test_empty_table(spark, tmp_path):
    assert written(spark, [], f"{tmp_path}/a") == {}
    assert web_archive.read_archive(spark, f"{tmp_path}/a").isEmpty()
