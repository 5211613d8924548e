"""Infilling texts against a plain version, and restored from their output."""

from __future__ import annotations

import hashlib
import random

from eventlane.llm import fill_middle


def expected(doc_id, text):
    text = text or ""
    h = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(h[k : k + 8], 16) for k in (0, 8, 16, 24)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in fill_middle.MARKS) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    parts = ["<P>" + text[:a], "<S>" + text[b:]]
    form = "spm" if h[3] % 100 < 20 else "psm"
    return n, form, a, b - a, "".join(parts if form == "psm" else parts[::-1]) + "<M>" + text[a:b]


def test_fill_in_middle(spark):
    rng = random.Random(1)
    texts = ["", None, "a", "é", "漢字🙂", "x<P>y", "a<M>", "<S", "<", "a\n\nb", "é🙂a" * 100000]
    texts += ["".join(rng.choices("aé漢🙂 <\n", k=rng.randrange(1, 400))) for _ in range(300)]
    rows = [*enumerate(texts), (7, texts[7]), (None, "no id")]
    docs = spark.createDataFrame([(k, t, "s", 1) for k, t in rows], "doc_id bigint, text string, form string, n int").repartition(3)
    made = fill_middle.fill_in_middle(docs)
    got = made.select("*", fill_middle.original_text("output", "form").alias("restored")).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(repr((k, *expected(k, t), t or "")) for k, t in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(docs.limit(0)).isEmpty()


def test_other_rates_and_marks(spark):
    docs = spark.createDataFrame([(k, f"text {k} with [a] bracket <P>" if k else "<|p|>") for k in range(50)], "doc_id bigint, text string")
    marks = ("<|p|>", "<|s|>", "<|m|>")
    made = fill_middle.fill_in_middle(docs, 100, 100, seed=3, marks=marks)
    rows = made.select("doc_id", "form", fill_middle.original_text("output", "form", marks).alias("restored")).join(docs, "doc_id").collect()
    assert all(r.form == ("spm" if r.doc_id else "plain") and r.restored == r.text for r in rows)
    assert fill_middle.fill_in_middle(docs, 0).where("form <> 'plain'").isEmpty()
