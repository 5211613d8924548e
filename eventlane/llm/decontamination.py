"""Documents that contain benchmark items, found by spaced-seed hashing.

A mask selects some of eight consecutive words and ignores the others, so a changed word between
selected positions does not hide a match.  Every mask position of the benchmark is a seed.  A bitmap
of the seeds, of fixed size, drops almost all document positions in the scan; the rest are joined
with the seeds by hash, and the words around each hit are then compared one by one.

Short items have masks of their own, which documents are scanned for only if there are such items.
Those of under eight words are found as a whole, by one hash of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlane.llm.words import PUNCTUATION, chunks, mix, word_hashes
from eventlane.session import materialize

SPAN, WINDOW = 8, 13
# Together the first two masks hit every 13 aligned words of which at most two differ.  The next three
# hit every item of 8 to 12 words of which at most a fifth differ.  The others are whole items.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 4, 5, 6, 7),
         (0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 3, 6, 7),
         *(tuple(range(n)) for n in range(1, SPAN)))
WHOLE = 5
BITMAP_BITS = 25


def masks_for(n_words: int) -> range:
    """The masks that find an item of so many words."""
    if n_words >= WINDOW:
        return range(2)
    return range(2, WHOLE) if n_words >= SPAN else range(WHOLE + n_words - 1, WHOLE + n_words) if n_words else range(0)


def _seeds(words: np.ndarray, k: int) -> np.ndarray:
    """The hash of the words of mask k at every position."""
    h = np.full(max(0, len(words) - MASKS[k][-1]), k + 1, np.uint64)
    for at in MASKS[k]:
        h = h * np.uint64(0xD6E8FEB86659FD93) + words[at : at + len(h)]
    return mix(h)


def _probes(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keep = np.uint64((1 << BITMAP_BITS) - 1)
    return (seeds & keep).astype(np.int64), ((seeds >> np.uint64(32)) & keep).astype(np.int64)


def _benchmark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in chunks(batches):
        words, bounds = word_hashes(texts, PUNCTUATION)
        own = [words[bounds[i] : bounds[i + 1]] for i in range(len(texts))]
        seeds = [[_seeds(w, k).view(np.int64).tolist() if k in masks_for(len(w)) else [] for k in range(len(MASKS))] for w in own]
        yield pa.RecordBatch.from_arrays(
            [part.column("item_id"), pa.array([w.view(np.int64) for w in own], pa.list_(pa.int64())),
             pa.array(seeds, pa.list_(pa.list_(pa.int64())))], ["item_id", "words", "seeds"])


def _regions(bitmap: np.ndarray, masks: list[int]):
    """Scans documents for positions whose seeds may be in the benchmark, and cuts out the words around them.

    Seeds of whole items need no words to compare: each comes once per document, in a row without words.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in chunks(batches):
            words, bounds = word_hashes(texts, PUNCTUATION)
            ids, rows = part.column("doc_id"), []
            spots, keys = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
            for k in masks:
                seeds = _seeds(words, k)
                a, b = _probes(seeds)
                at = np.flatnonzero(bitmap[a >> 3] >> (a & 7).astype(np.uint8) & 1)
                at = at[(bitmap[b[at] >> 3] >> (b[at] & 7).astype(np.uint8) & 1).astype(bool)]
                doc = np.searchsorted(bounds, at, "right") - 1
                inside = at + MASKS[k][-1] < bounds[doc + 1]
                at, doc = at[inside], doc[inside]
                if k < WHOLE:
                    spots.append(at)
                    keys.append(seeds[at])
                    continue
                found = np.unique(np.stack([doc, seeds[at].view(np.int64)]), axis=1)
                rows += [{"doc_id": ids[d].as_py(), "start": 0, "words": [], "hits": [{"at": 0, "seed": x}]} for d, x in found.T.tolist()]
            spot, key = np.concatenate(spots), np.concatenate(keys)
            order = np.argsort(spot, kind="stable")
            spot, key = spot[order], key[order].view(np.int64)
            doc = np.searchsorted(bounds, spot, "right") - 1
            new = np.flatnonzero((np.diff(spot, prepend=-WINDOW - 1) > WINDOW) | (np.diff(doc, prepend=-1) != 0))
            for a, b in zip(new, [*new[1:], len(spot)]):
                first, last = bounds[doc[a]], bounds[doc[a] + 1]
                start = max(first, spot[a] - WINDOW)
                near = words[start : min(last, spot[b - 1] + SPAN + WINDOW)].view(np.int64)
                rows.append({"doc_id": ids[int(doc[a])].as_py(), "start": int(start - first), "words": near.tolist(),
                             "hits": [{"at": int(p - first), "seed": int(k)} for p, k in zip(spot[a:b], key[a:b])]})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("doc_id", pa.int64()), ("start", pa.int64()), ("words", pa.list_(pa.int64())),
                ("hits", pa.list_(pa.struct([("at", pa.int64()), ("seed", pa.int64())])))]))

    return scan


def _agreement(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Aligned words that agree: in all, and as the best share of WINDOW consecutive ones (or of a shorter item)."""
    for batch in rows:
        best, equal = [], []
        for words, start, item, shift in zip(batch.words, batch.start, batch.item_words, batch["shift"]):
            a, b = max(0, start - shift), min(len(item), start + len(words) - shift)
            same = np.asarray(item[a:b]) == np.asarray(words[a + shift - start : b + shift - start])
            n = min(WINDOW, len(item))
            sums = np.cumsum([0, *same])
            best.append((sums[n:] - sums[:-n]).max() / n if len(same) >= n else 0.0)
            equal.append(int(same.sum()))
        yield pd.DataFrame({"doc_id": batch.doc_id, "item_id": batch.item_id, "similarity": best, "n_words": equal})


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Documents that hold part of a benchmark item, one row per pair.

    Returns doc_id, item_id, similarity (the share of equal words in the best 13 aligned words, or in
    a whole item of 8 to 12 words; at least `similarity`) and n_words (equal words around the hits).
    Nothing of 0.8 or more is missed.  Words are runs of letters and digits without regard to case.
    Items of under eight words match only if all their words stand in a row, so one of a word or two
    matches every document that has them.  Empty and null texts match nothing.
    """
    spark = docs.sparkSession
    lower = F.lower("text").alias("text")
    items = materialize(benchmark.select("item_id", lower).distinct().mapInArrow(
        _benchmark, "item_id bigint, words array<bigint>, seeds array<array<bigint>>"), "items")
    by_mask = items.select("item_id", F.posexplode("seeds").alias("mask", "own")).where(F.size("own") > 0)
    masks = sorted(r.mask for r in by_mask.select("mask").distinct().collect())
    seeds = by_mask.select("item_id", F.posexplode("own").alias("item_at", "seed"))
    # At most 2**BITMAP_BITS bits, whatever the size of the benchmark.
    mask = F.lit((1 << BITMAP_BITS) - 1)
    bits = seeds.select(F.explode(F.array(
        F.col("seed").bitwiseAND(mask), F.shiftrightunsigned("seed", 32).bitwiseAND(mask))).alias("bit"))
    bytes_ = bits.groupBy(F.shiftright("bit", 3).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1, cast(bit & 7 as int))")).alias("value")).toPandas()
    bitmap = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    bitmap[bytes_["at"].to_numpy(np.int64)] = bytes_.value.to_numpy(np.uint8)
    shared = spark.sparkContext.broadcast(bitmap)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _regions(shared.value, masks)(batches)

    regions = materialize(docs.select("doc_id", lower).mapInArrow(
        scan, "doc_id bigint, start bigint, words array<bigint>, hits array<struct<at: bigint, seed: bigint>>"), "regions")
    whole = regions.where(F.size("words") == 0).select("doc_id", F.explode("hits.seed").alias("seed")).join(seeds, "seed").join(
        items.select("item_id", F.size("words").cast("long").alias("n_words")), "item_id").select(
        "doc_id", "item_id", F.lit(1.0).alias("similarity"), "n_words")
    regions = regions.where(F.size("words") > 0)
    region = F.xxhash64("doc_id", "start", "words").alias("region")
    hits = regions.select(region, F.explode("hits").alias("hit")).select("region", "hit.*")
    pairs = hits.join(seeds, "seed").select("region", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    around = regions.select(region, "doc_id", "start", "words").distinct()
    compared = pairs.join(around, "region").join(
        items.select("item_id", F.col("words").alias("item_words")), "item_id").mapInPandas(
        _agreement, "doc_id bigint, item_id bigint, similarity double, n_words bigint")
    return compared.where(F.col("similarity") >= similarity - 1e-9).unionByName(whole).groupBy("doc_id", "item_id").agg(
        F.max("similarity").alias("similarity"), F.max("n_words").alias("n_words"))


def leaked_documents(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row per contaminated document: doc_id, similarity, n_items, item_ids."""
    return benchmark_leaks(docs, benchmark, similarity).groupBy("doc_id").agg(
        F.max("similarity").alias("similarity"), F.count("*").alias("n_items"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"))
