"""Fill-in-the-middle texts: documents with their middle moved to the end, to train infilling.

A document is cut at two characters drawn from a hash of its id.  Texts are stored in UTF-8, where
characters take one to four units, so the units at which the cuts fall are looked up in an indexable
skip list.  Both cuts are exact, however long the text is, and never split a character.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlane.llm.words import chunks

MARKS = ("<P>", "<S>", "<M>")
STRIDE = 16


class SkipList:
    """Finds the unit where a character begins from the number of characters before it.

    The lowest lane has a link for every unit, each express lane a link for STRIDE links of the lane
    below.  Links carry their width in units and in code points.
    """

    def __init__(self, units: np.ndarray) -> None:
        begins = (units & 0xC0) != 0x80
        self.lanes = [(np.ones(len(units), np.uint8), begins.view(np.uint8))]
        while len(self.lanes[-1][0]) > STRIDE:
            spots = np.arange(0, len(self.lanes[-1][0]), STRIDE)
            self.lanes.append(tuple(np.add.reduceat(width, spots, dtype=np.int64) for width in self.lanes[-1]))

    def seek(self, ranks: np.ndarray) -> np.ndarray:
        """The units before each of the given numbers of characters has passed."""
        left, link, passed = ranks.astype(np.int64), np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
        for units, points in reversed(self.lanes):
            link *= STRIDE
            for _ in range(STRIDE if len(points) else 0):
                at = np.minimum(link, len(points) - 1)
                go = (link < len(points)) & (points[at] <= left)
                left -= points[at] * go
                passed += units[at] * go
                link += go
        return passed


def fill_in_middle(docs: DataFrame, rate: int = 90, suffix_first: int = 20, seed: int = 1,
                   marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Every document as a training text: doc_id, n, form, prefix_chars, middle_chars, output.

    `rate` percent of the documents are rearranged, `suffix_first` percent of these as form spm (suffix,
    prefix, middle), the others as psm (prefix, suffix, middle); `marks` stand before prefix, suffix and
    middle.  All others are plain: the text as it is, with null widths.  So are empty texts and texts that
    hold a mark.  n counts the text's characters (code points); a null text is empty.  What is drawn
    depends on seed and doc_id alone, so reruns agree and repeated rows get equal results.
    """
    before, after, middle = (m.encode() for m in marks)

    def arranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in chunks(batches):
            n = pc.fill_null(pc.utf8_length(part.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            ids = ["" if x is None else x for x in part.column("doc_id").to_pylist()]
            drawn = np.array([np.frombuffer(hashlib.sha256(f"{seed}:{x}".encode()).digest()[:16], ">u4") for x in ids], np.int64)
            low, high = np.sort(drawn[:, :2] % (n[:, None] + 1), axis=1).T
            units = SkipList(np.frombuffer(b"".join(texts), np.uint8))
            first = np.cumsum(n) - n
            start, a, b = (units.seek(first + k) for k in (0, low, high))
            rows = []
            for k, text in enumerate(texts):
                if not text or drawn[k, 2] % 100 >= rate or before in text or after in text or middle in text:
                    rows.append(("plain", None, None, text))
                    continue
                p, s = int(a[k] - start[k]), int(b[k] - start[k])
                head, tail = (before, text[:p]), (after, text[s:])
                form, order = ("spm", tail + head) if drawn[k, 3] % 100 < suffix_first else ("psm", head + tail)
                rows.append((form, int(low[k]), int(high[k] - low[k]), b"".join((*order, middle, text[p:s]))))
            form, prefix, inner, output = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n), pa.array(form), pa.array(prefix, pa.int64()), pa.array(inner, pa.int64()),
                 pa.array(output, pa.binary()).view(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select("doc_id", "text").mapInArrow(
        arranged, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def original_text(output: Column | str, form: Column | str, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that `fill_in_middle` has rearranged, from its output and form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in marks), -1)
    order = F.when(form == "psm", F.array(*map(F.lit, (1, 3, 2)))).otherwise(F.array(*map(F.lit, (2, 3, 1))))
    return F.when(form == "plain", output).otherwise(F.concat(*[F.get(parts, order[k]) for k in range(3)]))
