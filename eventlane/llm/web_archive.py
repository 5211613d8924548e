"""Web archives (WARC 1.1): written in shards by many tasks, the same way on every run, and read back.

Records are ordered by page id and cut into ranges of like size by a running sum of their sizes, so
the ranges depend on the pages alone, not on how Spark has dealt them out.  One task writes a range and starts
a new file whenever the compressed one is full.  Tasks write under temporary names.  What they report decides
which files count, so a task that is repeated or broken off adds nothing; these files get their final names,
and the manifest, written last, makes the archive complete.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.llm.words import chunks
from eventlane.operators.joins import join_totals
from eventlane.operators.sequence import ordered_scan
from eventlane.session import materialize

# A range has up to SHARD bytes.  Small tables are cut into RANGES ranges, so that many tasks write them too.
SHARD, RANGES, FILE = 256 << 20, 64, 128 << 20
# Payloads under this size are always written out: a revisit would be no smaller.
LEAST = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PART = 1 << 20


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    path = path.replace("s3a://", "s3://", 1)
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def _record_id(page: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page} {digest}').urn}>"


def record(fields: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    head = "".join(f"{k}: {v}\r\n" for k, v in {**fields, "Content-Length": str(len(block))}.items())
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _page_record(page: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """A response, or with the id of an equal page, a revisit of it without the payload."""
    # Control characters and spaces cannot stand in a header.
    target = quote(url, safe="".join(map(chr, range(33, 127)))) if url else f"urn:page:{page}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if first is None else http
    fields = {"WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": _record_id(page, digest),
              "WARC-Date": date, "WARC-Target-URI": target, "Content-Type": "application/http; msgtype=response",
              "WARC-Payload-Digest": f"sha256:{digest}", "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}"}
    if page is not None:
        fields["Page-ID"] = str(page)
    if first is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": _record_id(first, digest), "Refers-To-Page-ID": str(first)}
    return record(fields, block)


def _revisits(sizes: DataFrame, least: int) -> DataFrame:
    """Pages whose payload a page with a smaller id has too: page_id, digest, first (that page)."""
    large = sizes.where(F.col("size") >= least)
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 AND first IS NOT NULL")
    return join_totals(large.select("page_id", "digest"), materialize(firsts, "payloads"), "digest") \
        .where(~F.col("page_id").eqNullSafe(F.col("first"))).select("page_id", "digest", "first").distinct()


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", shard_bytes: int = SHARD,
                  file_bytes: int = FILE, least: int = LEAST) -> DataFrame:
    """Write one record per page into the new folder `path`; returns the manifest.

    Reads page_id, url and html.  Of equal payloads of at least `least` bytes the page with the smallest id
    becomes a response, and the others revisit it.  Null html is an empty payload, and a page without a URL
    is named by its id.  Pages without an id come first and are never revisited; repeated rows are written
    as often as they occur.  `date` is the date of all records.

    Files are closed once they hold `file_bytes`, and named by range and number.  Equal pages, dates and sizes give
    equal files, byte for byte.  Executors write to `path` directly, so it must be shared storage: a folder or
    a URI that Arrow knows (file, s3, gs, hdfs).  The manifest, at `path`/manifest, lists every file: name, shard,
    records, bytes, sha256.  An archive without one is incomplete and can be written again.
    """
    spark, path = pages.sparkSession, path.rstrip("/")
    html = F.coalesce("html", F.lit("")).cast("binary")
    sizes = materialize(pages.select("page_id", F.octet_length(html).cast("long").alias("size"), F.sha2(html, 256).alias("digest")), "sizes")
    placed = ordered_scan(sizes.select("page_id", "size", F.lit(0).alias("all")), "all", ["page_id", "size"], running="size")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    shard = F.floor((F.col("run_size") - F.col("size")) / max(1, min(shard_bytes, total // RANGES)))
    # One number per shard: where its page ids begin.  The first shard takes whatever is smaller.
    begins = sorted(r[1] for r in placed.where("page_id IS NOT NULL").groupBy(shard).agg(F.min("page_id")).collect())
    shared = spark.sparkContext.broadcast(np.array(begins[1:], np.int64))

    @F.pandas_udf("int")
    def shard_of(page_id: pd.Series) -> pd.Series:
        ids = page_id.fillna(-(1 << 63)).astype("int64")
        return pd.Series(np.searchsorted(shared.value, ids, "right"))

    # The rows of revisits come before the pages they name, and tell the writer to leave out the payload.
    rows = _revisits(sizes, least).select("page_id", F.lit(None).cast("string").alias("url"), "digest", "first", F.lit(None).cast("string").alias("html")) \
        .unionByName(pages.select("page_id", "url", F.lit(None).cast("string").alias("digest"), F.lit(None).cast("long").alias("first"), "html"))
    rows = rows.withColumn("shard", shard_of(F.col("page_id").cast("long"))).repartitionById(max(1, len(begins)), "shard") \
        .sortWithinPartitions("shard", "page_id", F.col("digest").isNull(), "digest", "url", "html")
    run = f"{path}/temporary-{uuid.uuid4().hex[:12]}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _storage(run)
        files.create_dir(base)
        shard = number = -1
        out, done, twins, of = None, {}, {}, None

        def close() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pylist([{**done, "sha256": done["sha256"].hexdigest()}], pa.schema(
                [("name", pa.string()), ("shard", pa.int32()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string()),
                 ("temporary", pa.string())]))

        def put(data: bytes) -> None:
            out.write(data)
            done["sha256"].update(data)
            done["bytes"] += len(data)

        for part, payloads in chunks(batches, "html"):
            columns = (part.column(c).to_pylist() for c in ("shard", "page_id", "url", "digest", "first"))
            for to, page, url, digest, first, payload in zip(*columns, payloads):
                if page != of:
                    twins, of = {}, page
                if digest:
                    twins[digest] = first
                    continue
                if out is None or to != shard or done["bytes"] >= file_bytes:
                    if out is not None:
                        yield close()
                    shard, number = to, number + 1 if to == shard else 0
                    name, temporary = f"pages-{shard:06}-{number:04}.warc.gz", uuid.uuid4().hex
                    out = files.open_output_stream(f"{base}/{temporary}", compression=None)
                    done = {"name": name, "shard": shard, "records": 0, "bytes": 0, "sha256": hashlib.sha256(), "temporary": temporary}
                    put(record({"WARC-Type": "warcinfo", "WARC-Record-ID": _record_id(None, name), "WARC-Date": date, "WARC-Filename": name,
                                "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
                digest = hashlib.sha256(payload).hexdigest()
                put(_page_record(page, url, payload, digest, twins.get(digest), date))
                done["records"] += 1
        if out is not None:
            yield close()

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _storage(path)
        _, source = _storage(run)
        for batch in batches:
            for name, temporary in zip(batch.column("name").to_pylist(), batch.column("temporary").to_pylist()):
                # A repeated task finds some files renamed already.
                if files.get_file_info(f"{source}/{temporary}").type != fs.FileType.NotFound:
                    files.move(f"{source}/{temporary}", f"{base}/{name}")
            yield batch.drop_columns(["temporary"])

    manifest = "name string, shard int, records long, bytes long, sha256 string"
    written = materialize(rows.mapInArrow(write, f"{manifest}, temporary string"), "files")
    written.mapInArrow(commit, manifest).write.parquet(f"{path}/manifest")
    files, base = _storage(run)
    if files.get_file_info(base).type == fs.FileType.Directory:
        files.delete_dir(base)  # what broken-off tasks of this run have left
    return spark.read.parquet(f"{path}/manifest")


def _members(stream: pa.NativeFile) -> Iterator[bytes]:
    """The gzip members of a stream, one after the other."""
    data = stream.read(PART)
    while data:
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if not data:
                raise ValueError("an archive ends within a record")
            parts.append(member.decompress(data))
            data = member.unused_data or (b"" if member.eof else stream.read(PART))
        data = data or stream.read(PART)
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def read_archive(spark: SparkSession, path: str, with_html: bool = True) -> DataFrame:
    """The pages of an archive: page_id, url, record_type, refers_to, payload_bytes, payload_digest, html.

    Size and digest (hex SHA-256) are those of the full payload, for revisits too; their html is null, as is all
    html unless `with_html`.  url is as written, with control characters, spaces and non-ASCII percent-encoded.  Reads only
    files in the manifest, and fails on a payload that does not match its digest.
    """
    path = path.rstrip("/")
    manifest = spark.read.parquet(f"{path}/manifest").select("name")
    n = manifest.count()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _storage(path)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("html", pa.string())])
        for name in (x for batch in batches for x in batch.column("name").to_pylist()):
            rows, held = [], 0
            with files.open_input_stream(f"{base}/{name}", compression=None) as stream:
                for member in _members(stream):
                    head, _, rest = member.partition(b"\r\n\r\n")
                    fields = _fields(head)
                    if fields["WARC-Type"] == "warcinfo":
                        continue
                    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    new = fields["WARC-Type"] == "response"
                    if new and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{name}: the payload of {fields['WARC-Record-ID']} does not match its digest")
                    page, first = (int(fields[k]) if k in fields else None for k in ("Page-ID", "Refers-To-Page-ID"))
                    size = len(payload) if new else int(_fields(http)["Content-Length"])
                    rows.append((page, fields["WARC-Target-URI"], fields["WARC-Type"], first, size, digest,
                                 payload if new and with_html else None))
                    held += len(rows[-1][-1] or b"") + 200
                    if held > PART * 4:
                        yield _batch(rows, schema)
                        rows, held = [], 0
            if rows:
                yield _batch(rows, schema)

    return manifest.repartition(max(1, n), "name").mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, html string")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    *columns, html = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [*(pa.array(c, f.type) for c, f in zip(columns, schema)), pa.array(html, pa.binary()).view(pa.string())], schema=schema)
