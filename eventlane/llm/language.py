"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training adds up hashed n-gram counts per language in the tasks; only the finished matrix, of fixed
width, comes back.  Prediction looks every n-gram of a whole text up in that matrix, in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlane.llm.sampling import chance
from eventlane.llm.words import chunks

ORDERS = (1, 2, 3)
BUCKETS = 1 << 15
PIECE = 1 << 18


def _ngrams(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of the text's character n-grams, a piece of a long text at a time."""
    for at in range(0, len(text), PIECE):
        code = np.frombuffer(f" {text[max(0, at - 2) : at + PIECE].lower()} ".encode("utf-32-le", "replace"), np.uint32)
        h = np.zeros(len(code), np.uint32)
        for n in range(max(ORDERS)):
            h = (h[: len(code) - n] + code[n:] + np.uint32(n + 1)) * np.uint32(0x9E3779B1)
            h ^= h >> np.uint32(15)
            if n + 1 in ORDERS:
                yield h % np.uint32(BUCKETS)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for part, texts in chunks(batches):
        for lang, text in zip(part.column("lang").to_pylist(), texts):
            own = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
            for grams in _ngrams(text.decode()):
                own += np.bincount(grams, minlength=BUCKETS)
    for lang, own in totals.items():
        at = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(own[at])], ["lang", "bucket", "n"])


def train(docs: DataFrame, per_language: int = 2000) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities per bucket, from docs with text and lang.

    Learns from about `per_language` documents of each language, chosen by a hash of the doc_id.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = known.groupBy("lang").agg((per_language / F.count("*")).alias("share"))
    # One row per language, as in the finished matrix.
    sample = known.join(F.broadcast(share), "lang").where(chance("doc_id") < F.col("share"))
    counts = sample.select("lang", "text").mapInArrow(_counted, "lang string, bucket bigint, n bigint")
    rows = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(rows.lang.unique())
    matrix = np.full((len(names), BUCKETS), 0.5)
    matrix[rows.lang.map({x: k for k, x in enumerate(names)}).to_numpy(int), rows.bucket.to_numpy(int)] += rows.n
    return names, np.log(matrix / matrix.sum(axis=1, keepdims=True)).astype(np.float32)


def predict_languages(docs: DataFrame, model: tuple[list[str], np.ndarray], held_out: Column | None = None) -> DataFrame:
    """The likeliest language of every whole text: doc_id, held_out, lang_pred, score.

    score is the posterior probability of lang_pred under equal priors.  A null text, one without a
    letter, and any text under a model without languages are `und` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, matrix = shared.value
        for part, texts in chunks(batches):
            langs, scores = [], []
            for text, letters in zip(texts, part.column("letters").to_pylist()):
                if not letters or not names:
                    langs.append("und")
                    scores.append(0.0)
                    continue
                counts = np.zeros(BUCKETS, np.float32)
                for grams in _ngrams(text.decode()):
                    counts += np.bincount(grams, minlength=BUCKETS)
                used = np.flatnonzero(counts)
                fit = matrix[:, used].astype(np.float64) @ counts[used]
                best = int(fit.argmax())
                langs.append(names[best])
                scores.append(float(1 / np.exp(fit - fit[best]).sum()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("held_out"), pa.array(langs), pa.array(scores, pa.float64())],
                ["doc_id", "held_out", "lang_pred", "score"])

    marked = docs.select("doc_id", (F.lit(False) if held_out is None else held_out).alias("held_out"), "text",
                         F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    return marked.mapInArrow(predict, "doc_id bigint, held_out boolean, lang_pred string, score double")
