"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A document is the set of its five-word shingles.  Its sketch has COORDINATES values: in round i
every shingle is thrown into one of the bins with a hash value in [i, i + 1), and a bin keeps the
smallest value it ever gets.  After COORDINATES rounds, round COORDINATES + j throws all shingles
into bin j, so every coordinate is filled however short the text.  As later rounds only make larger
values, rounds can stop once all bins are filled, usually after one to three.

Documents that agree on a band of coordinates become candidates.  Candidates are then compared on
their full sets against a growing number of pivots per candidate group, until each group is either
one component or has had every document outside its largest component as a pivot.  After the first
round, groups are cut to documents that share rare shingles, so pages that only have a template in
common are not compared.  So every link that the banding finds is decided exactly, without making
all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlane.llm.words import chunks, mix, word_hashes
from eventlane.operators.components import connected_components
from eventlane.operators.joins import join_totals, split_by_keys, without_keys
from eventlane.session import materialize, settle

SHINGLE = 5
BANDS, ROWS = 40, 6
COORDINATES = BANDS * ROWS
# Pivots of a group in the first round, which settles most groups, and in the one after it.
PIVOTS, MORE_PIVOTS = 32, 1024
# Documents of one group that are compared in one call, and documents of all groups in one task.
BLOCK_DOCUMENTS, CELL_DOCUMENTS = 256, 1024

_rounds = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64))
_bands = mix(np.arange(1001, 1001 + BANDS, dtype=np.uint64))


def shingles(words: np.ndarray) -> np.ndarray:
    """The sorted distinct shingle hashes of one document's word hashes."""
    n = min(SHINGLE, len(words))
    if n == 0:
        return words
    out = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[k : k + len(out)]
    return np.unique(mix(out + np.uint64(n)))


def sketch(items: np.ndarray) -> np.ndarray:
    """The similarity sketch of a non-empty set of 64-bit hashes."""
    t, out = COORDINATES, np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    step = max(1, int(t * np.log(t) / len(items) / 2))
    for at in range(0, t, step):
        rounds = np.arange(at, min(t, at + step))
        h = mix(items ^ _rounds[rounds, None])
        value = (h >> np.uint64(10)) | (rounds.astype(np.uint64) << np.uint64(54))[:, None]
        np.minimum.at(out, (h % np.uint64(t)).ravel().astype(np.int64), value.ravel())
        empty = np.flatnonzero(out == np.iinfo(np.uint64).max)
        if not len(empty):
            return out
    for j in empty:
        out[j] = (mix(items ^ _rounds[t + j]).min() >> np.uint64(10)) | np.uint64((t + j) << 54)
    return out


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in chunks(batches):
        words, bounds = word_hashes(texts)
        sizes, marks, bands = [], [], []
        for i in range(len(texts)):
            items = shingles(words[bounds[i] : bounds[i + 1]])
            sizes.append(len(items))
            if len(items):
                marks.append(mix(items).sum() ^ np.uint64(len(items)))
                rows = sketch(items).reshape(BANDS, ROWS)
                keys = _bands.copy()
                for k in range(ROWS):
                    keys = mix(keys ^ rows[:, k]) + np.uint64(k)
                bands.append(keys.view(np.int64))
            else:
                marks.append(np.uint64(0))
                bands.append(np.empty(0, np.int64))
        yield pa.RecordBatch.from_arrays([
            part.column("doc_id"),
            pa.array(sizes, pa.int64()),
            pa.array(np.array(marks, np.uint64).view(np.int64)),
            pa.ListArray.from_arrays(np.cumsum([0, *map(len, bands)]).astype(np.int32), np.concatenate(bands)),
        ], ["doc_id", "n_shingles", "mark", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in chunks(batches):
        words, bounds = word_hashes(texts)
        items = [shingles(words[bounds[i] : bounds[i + 1]]).tobytes() for i in range(len(texts))]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("grp"), pa.array(items, pa.binary())], ["doc_id", "grp", "items"])


def _links(threshold: float):
    """Compares the documents of a cell with their groups' pivots; returns enough links to connect them."""

    def find(root: dict, x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        docs, pivots, out = rows[~rows.is_pivot], rows[rows.is_pivot], []
        by_block = dict(list(pivots.groupby(["grp", "block"], sort=False)))
        for key, own in docs.groupby(["grp", "block"], sort=False):
            if key not in by_block:
                continue
            ids, sets = own.doc_id.tolist(), [np.frombuffer(x, np.uint64) for x in own["items"]]
            sizes, flat = np.array([len(x) for x in sets]), np.concatenate(sets)
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            against = by_block[key]
            root = {x: x for x in [*ids, *against.doc_id]}
            apart = len(root) - 1
            for pivot, raw in zip(against.doc_id, against["items"]):
                if not apart:
                    break
                p = np.frombuffer(raw, np.uint64)
                found = p[np.minimum(np.searchsorted(p, flat), len(p) - 1)] == flat
                common = np.add.reduceat(found.astype(np.int64), starts)
                for k in np.flatnonzero(common >= threshold * (sizes + len(p) - common) - 1e-9):
                    a, b = find(root, ids[k]), find(root, pivot)
                    if a != b:
                        root[a] = b
                        apart -= 1
                        out.append((ids[k], pivot))
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return compare


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches:
        items = [np.frombuffer(x, np.int64) for x in part.column("items").to_pylist()]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("grp"), pa.array(items, pa.list_(pa.int64()))],
                                         ["doc_id", "grp", "shingles"])


def _regrouped(members: DataFrame, threshold: float) -> DataFrame:
    """Cuts groups into parts that no link can cross.

    Sort each document's shingles from the rarest in the group to the most frequent.  All that a linked pair has in common
    comes from its first common shingle on, so in both documents enough shingles for a link must follow there.  Only such
    shingles connect documents.  Those without one in common with any other of their group drop out.
    """
    each = members.select("doc_id", "grp", "items").mapInArrow(_lists, "doc_id bigint, grp bigint, shingles array<bigint>") \
        .select("doc_id", "grp", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")) \
        .select("doc_id", "size", F.xxhash64("grp", "shingle").alias("key"))
    common = materialize(each.groupBy("key").agg(F.count("*").alias("n"), F.min("size").alias("smallest")).where("n > 1"), "common")
    # Shingles of one document alone are its rarest, so they come before all of these.
    shared = join_totals(each, common, "key").groupBy("doc_id", "size").agg(
        F.sort_array(F.collect_list(F.struct("n", "key", "smallest"))).alias("shared"))
    # What a link to the smallest possible partner needs in common.
    needed = (F.col("size") + F.greatest("x.smallest", F.col("size") * threshold)) * (threshold / (1 + threshold)) - 1e-6
    keys = materialize(shared.select("doc_id", "size", F.size("shared").alias("left"), F.posexplode("shared").alias("at", "x"))
                       .where(F.col("left") - F.col("at") >= needed).select("doc_id", "x.key"), "rarest")
    least = keys.groupBy("key").agg(F.min("doc_id").alias("low"), F.count("*").alias("n")).where("n > 1")
    parts = connected_components(join_totals(keys, materialize(least, "least"), "key").select("doc_id", "low"), "doc_id", "low")
    return members.select("doc_id", "items").join(parts.select(F.col("node").alias("doc_id"), F.col("component").alias("grp")), "doc_id")


def _unsettled(members: DataFrame, labels: DataFrame, done: DataFrame) -> DataFrame:
    """The members of groups that may lack links, with `main`: whether they are in their group's largest component.

    A group is settled once it is one component, or all documents outside its largest one were pivots.
    """
    state = members.select("doc_id", "grp").join(labels, F.col("doc_id") == F.col("node"), "left") \
        .select("doc_id", "grp", F.coalesce("component", "doc_id").alias("component"))
    state = materialize(state, "state")
    parts = state.groupBy("grp", "component").agg(F.count("*").alias("n"))
    largest = parts.groupBy("grp").agg(
        F.max_by("component", F.struct("n", "component")).alias("top"), F.count("*").alias("parts"))
    state = state.join(largest.where("parts > 1"), "grp").withColumn("main", F.col("component") == F.col("top"))
    open_groups = state.where("NOT main").join(done, "doc_id", "left_anti").select("grp").distinct()
    return members.join(materialize(state.join(open_groups, "grp").select("doc_id", "main"), "open"), "doc_id")


def _compared(todo: DataFrame, chosen: DataFrame, threshold: float) -> DataFrame:
    """Links between all documents of `todo` and the pivots of their groups."""
    total = todo.count()
    cells = max(int(todo.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // CELL_DOCUMENTS))
    cell = F.pmod(F.xxhash64("grp", "block"), F.lit(cells))
    counts = todo.groupBy("grp").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("blocks"))
    left = todo.join(counts, "grp").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks")) \
        .select("doc_id", "grp", "block", "items", cell.alias("cell"), F.lit(False).alias("is_pivot"))
    right = todo.join(chosen, ["grp", "doc_id"]).join(counts, "grp") \
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))) \
        .select("doc_id", "grp", "block", "items", cell.alias("cell"), F.lit(True).alias("is_pivot"))
    return left.unionByName(right).groupBy("cell").applyInPandas(_links(threshold), "a bigint, b bigint")


def _verified_links(members: DataFrame, threshold: float) -> DataFrame:
    """Components over the links within each candidate group.  members: doc_id, grp, items."""
    done = members.sparkSession.createDataFrame([], "doc_id bigint")
    links, pivots, todo = None, PIVOTS, members.withColumn("main", F.lit(False))
    while True:
        rank = F.row_number().over(Window.partitionBy("grp").orderBy(F.xxhash64("doc_id"), "doc_id"))
        chosen = materialize(todo.where("NOT main").join(done, "doc_id", "left_anti").select("grp", "doc_id")
                             .withColumn("rank", rank).where(F.col("rank") <= pivots).select("grp", "doc_id"), "pivots")
        found = materialize(_compared(todo, chosen, threshold), "links")
        first = links is None
        links = found if first else links.unionByName(found)
        done = done.unionByName(chosen.select("doc_id"))
        labels = connected_components(links)
        todo = _unsettled(members, labels, done)
        if first and not todo.isEmpty():
            # Most groups are copies of one text and settled by now.  What is left may be alike without being linked.
            members = materialize(_regrouped(todo, threshold), "regrouped")
            todo = _unsettled(members, labels, done)
        if todo.isEmpty():
            return labels
        pivots = MORE_PIVOTS if first else pivots * 8


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Groups of documents linked by a shingle-set similarity of at least `threshold`.

    Reads doc_id (unique) and text; returns doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links) and kept (doc_id = component_id).  A text of one to four words is one
    shingle; an empty or null text has none and is linked with nothing.
    """
    return settle(docs.sparkSession, "near-duplicates", lambda: _groups(docs, threshold))


def _groups(docs: DataFrame, threshold: float) -> DataFrame:
    out = materialize(docs.select("doc_id", "text").mapInArrow(
        _sketched, "doc_id bigint, n_shingles bigint, mark bigint, bands array<bigint>"), "sketches")
    # Equal sets form one class; only its smallest document goes on.
    filled = out.where("n_shingles > 0")
    classes = materialize(filled.groupBy("n_shingles", "mark").agg(F.min("doc_id").alias("node"), F.count("*").alias("n")), "classes")
    copies = materialize(filled.join(classes.where("n > 1"), ["n_shingles", "mark"]).where("doc_id != node").select("doc_id"), "copies")
    keys = without_keys(filled.select("doc_id", "bands"), copies, "doc_id").select("doc_id", F.explode("bands").alias("band"))
    shared = materialize(keys.groupBy("band").agg(F.min("doc_id").alias("low"), F.count("*").alias("n")).where("n > 1"), "bands")
    alike = split_by_keys(keys, shared, "band")[1].join(shared, "band").where("doc_id != low")
    candidates = connected_components(alike.select("doc_id", "low"), "doc_id", "low")
    candidates = candidates.select(F.col("node").alias("doc_id"), F.col("component").alias("grp"))
    members = split_by_keys(docs.select("doc_id", "text"), candidates, "doc_id")[1].join(candidates, "doc_id")
    members = materialize(members.mapInArrow(_sets, "doc_id bigint, grp bigint, items binary"), "sets")
    labels = _verified_links(members, threshold)
    component = classes.join(labels, "node", "left") \
        .select("n_shingles", "mark", F.coalesce("component", "node").alias("component_id"))
    return out.select("doc_id", "n_shingles", "mark").join(component, ["n_shingles", "mark"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"))
