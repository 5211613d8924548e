"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte, a group ends, and all
tokens of one tokenizer in a group are linked with all of the other.  Most groups hold one token of each,
with the same bytes.  Their partner is known beforehand, from a table of both vocabularies, so they are
counted in a vector as long as the vocabulary.  Only the pairs of other groups are shuffled.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlane.llm.words import chunks
from eventlane.operators.joins import join_totals
from eventlane.session import materialize

# How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A pair of token ids is one number: the first id times 2**ID_BITS plus the second.
ID_BITS = 20
# Pairs that are held in memory at once.
BLOCK = 1 << 21
LINKS = "array<struct<pair: bigint, times: bigint>>"


class Tokenizers:
    """Both tokenizers, the bytes of their tokens, and for each token of A the one of B with the same bytes (else -1)."""

    def __init__(self, ranks: str, pieces: str) -> None:
        import sentencepiece
        import tiktoken

        with open(ranks, "rb") as lines:
            vocabulary = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._a = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.a = [b""] * (max(vocabulary.values()) + 1)
        for token, rank in vocabulary.items():
            self.a[rank] = token
        ids = range(self._b.get_piece_size())
        self.b = [bytes([int(self._b.id_to_piece(k)[3:5], 16)]) if self._b.is_byte(k)
                  else self._b.id_to_piece(k).replace("▁", " ").encode() for k in ids]
        usual = {self.b[k]: k for k in sorted(ids, key=lambda k: not self._b.is_byte(k))}
        self.same = np.array([usual.get(token, -1) for token in self.a])
        self.sizes = tuple(np.array([len(token) for token in tokens]) for tokens in (self.a, self.b))
        # How an id is written, within a run of tokens and at its end.
        self.names = [f"{k}{end}".encode() for tokens, ends in ((self.a, ",|"), (self.b, ",;"))
                      for k in range(len(tokens)) for end in ends]

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """The ids of a space and the text in both tokenizers; none if their bytes do not give it back."""
        whole = (" " + text).encode()
        a, b = (self._a.encode_ordinary(" " + text), self._b.encode(text)) if text else ([], [])
        exact = b"".join([self.a[k] for k in a]) == whole == b"".join([self.b[k] for k in b])
        return (a, b) if exact else ([], [])


@lru_cache(1)
def tokenizers(ranks: str, pieces: str) -> Tokenizers:
    """The tokenizers of a process, loaded once."""
    return Tokenizers(ranks, pieces)


def _distinct(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys and the sum of their times."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(times[order], first) if len(first) else times[:0]


def _products(doc: np.ndarray, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs within groups, as (document and pair, times), each only once.

    doc: the document of each group; a, b: group * 2**ID_BITS + id of their tokens.
    """
    ids = (1 << ID_BITS) - 1
    (a, a_times), (b, b_times) = (_distinct(x, np.ones(len(x), np.int64)) for x in (a, b))
    order = np.lexsort((a, a & ids, doc[a >> ID_BITS]))
    a, a_times = a[order], a_times[order]
    first = np.searchsorted(b, a >> ID_BITS << ID_BITS)
    n = np.searchsorted(b, (a >> ID_BITS) + 1 << ID_BITS) - first
    own = doc[a >> ID_BITS] << ID_BITS | a & ids
    starts = np.flatnonzero(np.diff(own, prepend=-1))  # a token of a document stays in one block
    before = np.concatenate([[0], np.cumsum(n)])
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(before[starts], before[starts[at]] + BLOCK)))
        rows = slice(starts[at], starts[to] if to < len(starts) else len(a))
        row = np.repeat(np.arange(rows.start, rows.stop), n[rows])
        with_b = first[row] + np.arange(len(row)) - (before[row] - before[rows.start])
        # Documents of a batch, numbered from 0, leave room for both ids.
        yield _distinct(own[row] << ID_BITS | b[with_b] & ids, a_times[row] * b_times[with_b])
        at = to


def _lists(doc: np.ndarray, n_docs: int, pair: np.ndarray, times: np.ndarray) -> pa.ListArray:
    """Pairs in order of document as one list per document."""
    offsets = np.searchsorted(doc, np.arange(n_docs + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(pair), pa.array(times)], ["pair", "times"]))


def _aligned(part: pa.RecordBatch, known: Tokenizers) -> pa.RecordBatch:
    encoded = [known.encode(t or "") for t in part.column("text").to_pylist()]
    n_docs = len(encoded)
    counts = np.array([(len(a), len(b)) for a, b in encoded], np.int64).T
    a, b = (np.fromiter((k for ids in encoded for k in ids[side]), np.int64, counts[side].sum()) for side in (0, 1))
    # A group ends where tokens of both end; texts do so by themselves.
    ends = [np.cumsum(size[ids]) for size, ids in zip(known.sizes, (a, b))]
    last = [np.isin(x, y, assume_unique=True) for x, y in (ends, ends[::-1])]
    group = [np.cumsum(x) - x for x in last]
    size_a, size_b = (np.bincount(g, minlength=last[0].sum()) for g in group)
    first_a, first_b = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b
    doc = np.repeat(np.arange(n_docs), counts[0])[first_a]
    plain = (size_a == 1) & (size_b == 1) & (known.same[a[first_a]] == b[first_b])

    text = np.empty(len(a) + len(b), np.int64)
    text[np.arange(len(a)) + first_b[group[0]]] = 2 * a + last[0]
    text[np.arange(len(b)) + (first_a + size_a)[group[1]]] = 2 * (len(known.a) + b) + last[1]
    bounds, names = np.concatenate([[0], np.cumsum(counts.sum(0))]), known.names
    digests = [hashlib.sha256(b"".join([names[k] for k in text[x:y].tolist()])[:-1]).hexdigest() if y > x else ""
               for x, y in zip(bounds, bounds[1:])]

    ids = (1 << ID_BITS) - 1
    same = [(doc[plain] << ID_BITS | a[first_a[plain]], np.ones(plain.sum(), np.int64))]
    other = []
    for key, times in _products(doc, *((g << ID_BITS | x)[~plain[g]] for g, x in zip(group, (a, b)))):
        usual = known.same[key >> ID_BITS & ids] == key & ids
        same.append((key[usual] >> ID_BITS, times[usual]))
        other.append((key[~usual], times[~usual]))
    key, times = _distinct(*map(np.concatenate, zip(*same)))
    more, more_times = map(np.concatenate, zip(*other)) if other else (key[:0], times[:0])
    return pa.RecordBatch.from_arrays([
        part.column("doc_id"), pa.array(counts[0]), pa.array(counts[1]), pa.array(np.bincount(doc, minlength=n_docs)),
        pa.array(np.bincount(doc, size_a * size_b, n_docs).astype(np.int64)), pa.array(digests),
        _lists(key >> ID_BITS, n_docs, key & ids, times),
        _lists(more >> 2 * ID_BITS, n_docs, more & (1 << 2 * ID_BITS) - 1, more_times),
    ], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "same", "other"])


def _vector(rows: DataFrame, size: int) -> np.ndarray:
    """Values of (id, n) rows, one per id, as a vector of the vocabulary's length."""
    found, out = rows.toPandas(), np.zeros(size, np.int64)
    out[found["id"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return out


def align_tokenizers(docs: DataFrame, ranks: str, pieces: str) -> DataFrame:
    """How two tokenizers cut every document, and how common the links between their tokens are.

    `ranks` is the file of a byte-level tokenizer A (token and rank per line), `pieces` that of a
    SentencePiece model B; executors must find both at the given paths.  Both encode the text after a space.

    Returns doc_id; n_a and n_b (tokens); n_groups; n_links (pairs of tokens that share a group); n_best
    (links whose pair is in as many documents as any pair of its A token); count_sum (over links, the
    documents that hold their pair); groups_sha256 (of the groups, written like `1,2|3;4|5,6`).  A text that is
    null, empty, or not given back by the tokens' bytes has no tokens: zeros and an empty digest.
    Repeated rows count as documents of their own.
    """
    n_ids = len(tokenizers(ranks, pieces).a)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokenizers(ranks, pieces)
        for part, _ in chunks(batches):
            yield _aligned(part, known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(n_ids, np.int64)
        for batch in batches:
            n += np.bincount(batch.column("same").flatten().field("pair").to_numpy(), minlength=n_ids)
        found = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n[found])], ["id", "n"])

    numbers = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
    found = docs.select("doc_id", "text").mapInArrow(align, f"{numbers}, same {LINKS}, other {LINKS}")
    found = materialize(found.withColumn("row", F.monotonically_increasing_id()), "alignment")
    usual = _vector(found.select("same").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")), n_ids)
    links = found.select("row", F.inline("other"))
    pairs = materialize(links.groupBy("pair").agg(F.count("*").alias("n")), "pairs")
    own = F.shiftright("pair", ID_BITS).alias("id")
    best = np.maximum(usual, _vector(pairs.groupBy(own).agg(F.max("n").alias("n")), n_ids))
    shared = docs.sparkSession.sparkContext.broadcast((usual, best))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        usual, best = shared.value
        for batch in batches:
            same = batch.column("same")
            link, n_rows = same.flatten(), batch.num_rows
            ids, times = link.field("pair").to_numpy(), link.field("times").to_numpy()
            row = np.repeat(np.arange(n_rows), np.diff(same.offsets.to_numpy()))
            sums = np.zeros((2, n_rows), np.int64)
            np.add.at(sums[0], row, times * (usual[ids] == best[ids]))
            np.add.at(sums[1], row, times * usual[ids])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, sums)], [*batch.schema.names[:-1], "n_best", "count_sum"])

    scored = found.drop("other").select("row", *[c for c in found.columns if c not in ("row", "same", "other")], "same") \
        .mapInArrow(score, f"row bigint, {numbers}, n_best bigint, count_sum bigint")
    # The best count of an id is one row per token of the vocabulary.
    top = docs.sparkSession.createDataFrame([(k, n) for k, n in enumerate(best.tolist()) if n], "id bigint, best bigint")
    ranked = pairs.withColumn("id", own).join(F.broadcast(top), "id").select("pair", "n", (F.col("n") == F.col("best")).alias("is_best"))
    more = join_totals(links, ranked, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_sum"))
    return scored.join(more, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"), "groups_sha256")
