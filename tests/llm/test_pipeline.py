"""The corpus pipeline: every stage on small tables with odd rows, and the whole run."""

from __future__ import annotations

import pathlib
import random

import pytest

import corpus_pipeline
from eventlane.llm import mixing

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents of 12 sources: plain ones, copies, leaks, a line that all carry, short and odd ones."""
    rng, path = random.Random(5), str(tmp_path_factory.mktemp("tables"))
    text = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    item = text(30)
    texts = [f"{text(60)}\nall sites have this line\n{text(40)}" for _ in range(60)]
    texts += [texts[3] + " end", texts[4].upper(), f"{text(50)} {item} {text(50)}", "too short", "same words again " * 40, "", None]
    rows = [(k, t, "xx", f"s{k % 12}", 1, "mine", "mine", "mine") for k, t in enumerate(texts)] + [(None, text(80), None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, copies string, n_lines string")
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def after(spark, folder, stage, docs=None):
    docs = spark.read.parquet(f"{folder}/documents.parquet") if docs is None else docs
    return STAGES[stage](spark, docs, folder)


def ids(df):
    return {r.doc_id for r in df.select("doc_id").collect()}


@pytest.mark.parametrize("stage, gone", [
    ("quality_rules", {63, 64, 65, 66}), ("near_duplicates", {60, 61}), ("decontamination", {62}), ("line_dedup", set())])
def test_stages_drop_what_they_should(spark, folder, stage, gone):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    got = after(spark, folder, stage)
    assert got.columns == docs.columns
    assert ids(got) == ids(docs) - gone and got.count() == docs.count() - len(gone)


def test_lines(spark, folder):
    got = after(spark, folder, "line_dedup").collect()
    assert all("all sites" not in (r.text or "").lower() and r.n_lines in ("mine", None) for r in got)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in got)
    assert {r.doc_id for r in got if r.text and "\n" in r.text} == {*range(62)}


def test_mix_and_whole_run(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = after(spark, folder, "source_mix")
    assert mixed.columns == [*docs.drop("size", "copies").columns, "size", "copies"]
    rows = mixed.collect()
    assert rows and all(r["size"] == len(r.text.split()) and 1 <= r.copies <= 3 for r in rows) and len(rows) == len({r.doc_id for r in rows})
    out = corpus_pipeline.run(spark, folder)
    assert ids(out) <= {*range(60), None} and "all sites" not in " ".join(r.text for r in out.collect())


def test_mix_leaves_texts_in_place(spark, tmp_path):
    """Taking documents by their mix must not send their texts through a shuffle."""
    rng = random.Random(8)
    rows = [(k, " ".join(f"{rng.getrandbits(40):x}" for _ in range(300)), f"s{k % 5}") for k in range(3000)]  # made-up words
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    shuffled = lambda: {f: f.stat().st_size for x in folders for f in pathlib.Path(x.getPath()).rglob("shuffle_*.data")}
    limit, before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), shuffled()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 10000)
    try:
        got = {(r.doc_id, r.text, r["size"], r.copies) for r in STAGES["source_mix"](spark, docs, "").collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sum(size for f, size in shuffled().items() if f not in before) < sum(len(r[1]) for r in rows) / 4
    copies = {r.doc_id: r.copies for r in mixing.mix_sources(docs).collect()}
    assert got == {(k, text, 300, copies[k]) for k, text, _ in rows if copies[k]}


@pytest.mark.parametrize("stage", STAGES)
def test_empty_tables(spark, folder, stage):
    assert after(spark, folder, stage, spark.read.parquet(f"{folder}/documents.parquet").limit(0)).isEmpty()
