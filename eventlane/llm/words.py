"""Vectorised word hashing shared by the text operators.

Texts are hashed in numpy, a block of bytes at a time: no Python object is made per word, and
the memory needed follows the block size, not the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
BLOCK = 1 << 19
CHUNK = 1 << 22

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# Everything in ASCII that is neither a letter nor a digit.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])

EXACT = np.random.default_rng(20240301).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
FOLDED = EXACT.copy()
FOLDED[65:91] = FOLDED[97:123]  # A-Z count as a-z
_tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """The powers 0..n of BASE and of its inverse modulo 2**64, grown when needed."""
    if len(_tables[0]) <= n:
        size = max(n + 1, BLOCK + 1)
        for k, base in enumerate((BASE, INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _tables[k] = np.multiply.accumulate(steps)
    return _tables


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def prefix_hashes(data: np.ndarray, values: np.ndarray = EXACT) -> np.ndarray:
    """Running polynomial hashes h, one longer than the data.

    (h[b] - h[a]) * INVERSE**a is the hash of data[a:b], wherever it stands.
    """
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _powers(len(data))[0][: len(data)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return (prefix[ends] - prefix[starts]) * _powers(len(prefix))[1][starts]


def word_hashes(texts: list[bytes], separators: np.ndarray = SPACE,
                values: np.ndarray = FOLDED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and where each text's words begin.

    Words of text i are hashes[bounds[i]:bounds[i + 1]].
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    gap = separators[data]
    edges = np.flatnonzero(np.diff(gap, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)])
    hashes, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):  # a block ends after a word, so a very long word makes a longer block
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK)))
        first = starts[at]
        prefix = prefix_hashes(data[first : ends[to - 1]], values)
        hashes[at:to] = span_hashes(prefix, starts[at:to] - first, ends[at:to] - first)
        at = to
    return mix(hashes), np.searchsorted(starts, offsets)


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with about CHUNK bytes of text each, and their texts (null: empty)."""
    for batch in batches:
        values = batch.column(column)
        sizes = np.cumsum(np.nan_to_num(np.asarray(
            pc.binary_length(values).to_numpy(zero_copy_only=False), np.float64)))
        at = 0
        while at < batch.num_rows:
            before = sizes[at - 1] if at else 0.0
            to = max(at + 1, int(np.searchsorted(sizes, before + CHUNK, "right")))
            part = batch.slice(at, to - at)
            yield part, [t or b"" for t in part.column(column).cast(pa.binary()).to_pylist()]
            at = to
