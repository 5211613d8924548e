"""Remove passages that already occurred earlier in the corpus, byte for byte.

A passage is repeated where LENGTH bytes are the same as LENGTH bytes that start earlier.  Sorting all
suffixes would show that, but would need a row per byte.  Grouping phrases needs one per phrase:

* Rolling hashes of short windows trigger phrase borders.  Every string of LENGTH bytes is given to
  the smallest window hash in it, so neighbouring strings share a trigger and make up a phrase, and
  equal text is cut in the same way wherever it stands.
* Phrases are sorted by trigger and content.  All but the first of equal phrases are repeated whole.
* Different phrases around one trigger are the dictionary entries that may still share strings, where
  a copied passage begins or ends.  A string holds its trigger and, before or after it, at least SIDE
  further bytes, so phrases are split into these two sides, and sides that occur once drop out.  Of the
  others, the suffixes, cut to LENGTH bytes, are grouped.

Equal strings have equal triggers, so nothing is missed.  Contents are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlane.llm.words import chunks, mix, prefix_hashes, span_hashes
from eventlane.operators.joins import join_totals, split_by_keys
from eventlane.session import materialize, settle

LENGTH, TRIGGER = 100, 24
STEPS = LENGTH - TRIGGER + 1
SIDE = (LENGTH - TRIGGER) // 2
PIECE = 1 << 19


def _phrases(text: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Start, number of strings, trigger, its distance from the start and content hash of each phrase.

    text: the bytes of several documents; ends: for each byte, where its document ends.
    """
    for at in range(0, max(0, len(text) - LENGTH + 1), PIECE):
        data = text[at : at + PIECE + LENGTH - 1]
        prefix = prefix_hashes(data)
        spots = np.arange(len(data) - TRIGGER + 1)
        window = mix(span_hashes(prefix, spots, spots + TRIGGER))
        least = window >> np.uint64(20) << np.uint64(20) | spots.astype(np.uint64)
        width = 1
        while 2 * width <= STEPS:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[: len(least) - (STEPS - width)], least[STEPS - width :])
        trigger = (least & np.uint64((1 << 20) - 1)).astype(np.int64)
        whole = np.flatnonzero(np.arange(at, at + len(trigger)) + LENGTH <= ends[at : at + len(trigger)])
        if not len(whole):
            continue
        new = np.flatnonzero((np.diff(whole, prepend=-9) != 1) | (np.diff(trigger[whole], prepend=-9) != 0))
        start, n = whole[new], np.diff(np.append(new, len(whole)))
        yield start + at, n, window[trigger[start]], trigger[start] - start, mix(span_hashes(prefix, start, start + n + LENGTH - 1))


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes, where each document begins, and for each byte where its document ends."""
    sizes = np.array([len(t) for t in texts], np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    return np.frombuffer(b"".join(texts), np.uint8), bounds, np.repeat(bounds[1:], sizes)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in chunks(batches):
        data, bounds, ends = _joined(texts)
        found = list(_phrases(data, ends))
        if not found:
            continue
        start, n, trigger, distance, content = (np.concatenate(x) for x in zip(*found))
        doc = np.searchsorted(bounds, start, "right") - 1
        start -= bounds[doc]
        ids = part.column("doc_id").take(pa.array(doc))
        order = np.lexsort((start, ids.to_numpy(zero_copy_only=False), content))
        # A phrase that is repeated within these texts needs no further comparison, however common it is.
        same = content[order][1:] == content[order][:-1]
        own = ids.to_numpy(zero_copy_only=False)[order]
        again = np.zeros(len(order), bool)
        first = np.maximum.accumulate(np.where(np.append(True, ~same), np.arange(len(order)), 0))
        again[order] = (own[first] != own) | (start[order][first] != start[order])
        trigger = np.where(again, mix(trigger + start.astype(np.uint64) * np.uint64(977) + content), trigger)
        # Start, distance, number of strings and `again` share a number: these rows are most of what is shuffled.
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(start << 15 | distance << 8 | n << 1 | again), pa.array(trigger.view(np.int64)),
             pa.array(content.view(np.int64))], ["doc_id", "place", "trigger", "content"])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compressed texts, for joins."""
    for part, texts in chunks(batches):
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array([zlib.compress(t, 1) for t in texts], pa.binary())], ["doc_id", "text"])


def _sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The two sides of the given phrases: those of its strings with SIDE bytes before the trigger, and all others.

    A side's key is the hash of what its strings have in common: the trigger and SIDE bytes before or after it.
    """
    for part, texts in chunks(batches):
        rows, at, size = [], [], 0
        for doc_id, packed, phrases in zip(part.column("doc_id").to_pylist(), texts, part.column("phrases").to_pylist()):
            text = zlib.decompress(packed)
            for p in phrases:
                trigger, start, end = p["start"] + p["distance"], p["start"], p["start"] + p["n"]
                middle = min(end, max(start, trigger - SIDE + 1))  # the first string with fewer bytes before the trigger
                for first, last, common in ((start, middle, trigger - SIDE), (middle, end, trigger)):
                    if first < last:
                        rows.append((doc_id, first, text[first : last + LENGTH - 1]))
                        at.append(size + common - first)
                        size += last - first + LENGTH - 1
        if rows:
            doc_id, start, side = zip(*rows)
            at = np.array(at)
            key = mix(span_hashes(prefix_hashes(np.frombuffer(b"".join(side), np.uint8)), at, at + TRIGGER + SIDE))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()), pa.array(key.view(np.int64)), pa.array(side, pa.binary())],
                ["doc_id", "start", "key", "bytes"])


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Start and hash of every string in the given sides."""
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            texts = part.column("bytes").to_pylist()
            sizes = np.array([len(t) for t in texts])
            n, first = sizes - LENGTH + 1, np.cumsum(sizes) - sizes
            row = np.repeat(np.arange(len(n)), n)
            step = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            spots = first[row] + step
            key = mix(span_hashes(prefix_hashes(np.frombuffer(b"".join(texts), np.uint8)), spots, spots + LENGTH))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row)), pa.array(step + part.column("start").to_numpy()[row]),
                 pa.array(key.view(np.int64))], ["doc_id", "start", "string"])


def _without_spans(batches: Iterator[pa.RecordBatch], with_text: bool) -> Iterator[pa.RecordBatch]:
    for part, texts in chunks(batches):
        rows = []
        for packed, spans in zip(texts, part.column("spans").to_pylist()):
            text = zlib.decompress(packed)
            kept, at, removed, runs = [], 0, 0, 0
            last = -1
            for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                if start > last:
                    runs += 1
                    kept.append(text[at:start])
                removed += max(0, end - max(start, last if last > 0 else 0))
                last = at = max(last, end)
            kept.append(text[at:])
            rest = b"".join(kept)
            rows.append((len(text), removed, runs, hashlib.sha256(rest).hexdigest(), rest if with_text else None))
        n, removed, runs, digest, rest = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
             pa.array(digest), pa.array(rest, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte ranges covered by LENGTH bytes that also start earlier: doc_id, start, end.  They may overlap.

    Earlier means a smaller doc_id, or the same document and an earlier start.
    """
    return settle(docs.sparkSession, "repeats", lambda: _repeated_spans(docs))


def _repeated_spans(docs: DataFrame) -> DataFrame:
    spot = F.struct("doc_id", "start")
    phrases = docs.select("doc_id", "text").mapInArrow(
        _parsed, "doc_id bigint, place bigint, trigger bigint, content bigint").repartition("trigger")
    phrases = phrases.select(
        "doc_id", "trigger", "content", F.shiftright("place", 15).alias("start"), F.expr("cast(shiftright(place, 8) & 127 as int)").alias("distance"),
        F.expr("cast(shiftright(place, 1) & 127 as int)").alias("n"), F.expr("place & 1 = 1").alias("again"))
    phrase, trigger = Window.partitionBy("trigger", "content"), Window.partitionBy("trigger")
    phrases = phrases.withColumn("again", F.col("again") | (F.min(spot).over(phrase) < spot)) \
        .withColumn("shared", F.min("content").over(trigger) != F.max("content").over(trigger))
    phrases = materialize(phrases.where("again OR shared").select("doc_id", "start", "n", "again", "distance"), "phrases")

    border = phrases.where("NOT again").select("doc_id", F.struct("start", "n", "distance").alias("p")).distinct() \
        .groupBy("doc_id").agg(F.collect_list("p").alias("phrases"))
    texts = docs.select("doc_id", "text").mapInArrow(_packed, "doc_id bigint, text binary").alias("d").join(
        border.alias("b"), F.col("d.doc_id").eqNullSafe(F.col("b.doc_id"))).select("d.doc_id", "text", "phrases")
    sides = materialize(texts.mapInArrow(_sides, "doc_id bigint, start bigint, key bigint, bytes binary"), "sides")
    common = materialize(sides.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "common")
    strings = materialize(join_totals(split_by_keys(sides, common, "key")[1], common, "key").select("doc_id", "start", "bytes")
                          .mapInArrow(_suffixes, "doc_id bigint, start bigint, string bigint"), "strings")
    firsts = materialize(strings.groupBy("string").agg(F.min(spot).alias("first"), F.count("*").alias("n")).where("n > 1"), "firsts")
    strings = join_totals(strings, firsts, "string").where(F.col("first") < spot)
    # Neighbouring strings become one range.
    line = Window.partitionBy("doc_id").orderBy("start")
    runs = strings.select("doc_id", "start").distinct().withColumn("run", F.col("start") - F.row_number().over(line)) \
        .groupBy("doc_id", "run").agg(F.min("start").alias("start"), (F.max("start") + LENGTH).alias("end"))
    whole = phrases.where("again").select("doc_id", "start", (F.col("start") + F.col("n") + LENGTH - 1).alias("end"))
    return whole.unionByName(runs.select("doc_id", "start", "end"))


def remove_repeats(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Every document without its repeated passages.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and kept (the
    remaining bytes, which may split a character; null unless `with_text`).  A null text is empty.  Texts under LENGTH bytes
    stay whole; rows repeating both doc_id and text are one document and get the same result.
    """
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    joined = docs.select("doc_id", "text").mapInArrow(_packed, "doc_id bigint, text binary").alias("d").join(
        spans.alias("s"), F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")), "left").select("d.doc_id", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _without_spans(batches, with_text)

    return joined.mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
