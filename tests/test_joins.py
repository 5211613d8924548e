"""Joins that keep frequent keys in place or drop rows early give the rows of a plain join."""

from __future__ import annotations

import os

import pytest

from eventlane.operators import joins
from eventlane.session import checkpoint_root, materialize, settle


@pytest.mark.parametrize("hot", [1 << 16, 5, 1])
def test_join_totals(spark, monkeypatch, hot):
    monkeypatch.setattr(joins, "HOT_KEYS", hot)
    rows = [(k, k % 7 if k < 50 else 99) for k in range(200)] + [(-1, None)]
    df = spark.createDataFrame(rows, "id int, key int")
    totals = df.where("key <> 3").groupBy("key").count().withColumnRenamed("count", "n")
    got = sorted(map(tuple, joins.join_totals(df, totals, "key").select("id", "key", "n").collect()))
    counts = {k: sum(x == k for _, x in rows) for _, k in rows}
    assert got == sorted((i, k, counts[k]) for i, k in rows if k not in (3, None))


@pytest.mark.parametrize("words", [1 << 19, 2])
def test_split_by_keys(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "WORDS", words)
    df = spark.createDataFrame([(k, "x") for k in [*range(3000), 5, None]], "id bigint, _word2 string")
    keys = spark.createDataFrame([(k,) for k in [*range(0, 3000, 100), 5, 5, 7777, None]], "id bigint")
    absent, possible = joins.split_by_keys(df, keys, "id")
    gone = {r.id for r in keys.collect()}
    assert not gone & {r.id for r in absent.collect()} and absent.count() + possible.count() == 3002
    assert words == 2 or possible.count() < 40
    left = joins.without_keys(df, keys, "id")
    assert left.columns == df.columns and sorted(r.id for r in left.where("id IS NOT NULL").collect()) == sorted(set(range(3000)) - gone)
    assert left.where("id IS NULL").count() == 1
    assert joins.without_keys(df, keys.limit(0), "id").count() == 3002


def test_settle_removes_only_what_it_made(spark):
    kept = materialize(spark.range(3), "mine")

    def make():
        first = materialize(spark.range(5), "step")
        return settle(spark, "inner", lambda: materialize(first, "deep").where("id > 1")).where("id > 2")

    before = set(os.listdir(checkpoint_root(spark).removeprefix("file:")))
    out = settle(spark, "result", make)
    new = set(os.listdir(checkpoint_root(spark).removeprefix("file:"))) - before
    assert out.count() == 2 and kept.count() == 3 and [n.split("-")[0] for n in new] == ["result"]
