"""Purchases, searches and the restated summary against brute force, with one customer spread over tasks."""

from __future__ import annotations

import collections
import datetime as dt
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from conftest import as_dicts
from eventlane.operators import attribution, restated, similar
from eventlane.operators.search import _fold_one
from eventlane.plans.common import raw_events

START = dt.datetime(2024, 3, 1)
SCHEMA = ("topic string, partition int, offset bigint, broker_time timestamp, customer_id bigint, event_time timestamp, event_date date, "
          "type string, product bigint, query string, position bigint, referrer string")


@pytest.fixture(scope="module")
def flat(spark):
    """Made-up events: two thirds from one customer, many at the same instant, in a few days."""
    rng, rows = random.Random(3), []
    for k in range(3000):
        customer = rng.choice([7, 7, 7, 7, *range(5), None])
        time = START + dt.timedelta(hours=rng.randrange(200)) if rng.random() < 0.95 else None
        arrival = (time or START) + dt.timedelta(hours=rng.choice([0, 0, 1, 30, 90]))
        rows.append(("t", k % 3, k, arrival, customer, time, time and time.date(), rng.choice(["view", "view", "click", "purchase", "Click", None]),
                     rng.choice([1, 2, 3, 4, None]), rng.choice([None, " Red  shoe", "red shoe", "CAFÉ", "café", "  "]),
                     rng.choice([None, 1, 2, 9]), rng.choice([None, None, None, "/p", "https://A.example:80/x", "http://b.example?q", "ftp://c"])))
    return spark.createDataFrame(rows, SCHEMA).repartition(9).cache()


def known(flat):
    rows = [r for r in as_dicts(flat) if r["customer_id"] is not None and r["event_time"] is not None]
    return sorted(rows, key=lambda r: (r["customer_id"], r["event_time"], r["topic"], r["partition"], r["offset"]))


@pytest.mark.parametrize("parts", ["1", "13"])
def test_purchase_attribution(spark, flat, parts):
    last, want = {}, []
    for r in known(flat):
        host = re.match(r"(?i)https?://([^/?#:]*)", r["referrer"] or "")
        if host:
            last[r["customer_id"]] = (host[1].lower(), r["event_time"])
        if r["type"] == "purchase":
            want.append((r["topic"], r["partition"], r["offset"], r["customer_id"], r["event_time"], *last.get(r["customer_id"], (None, None))))
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        got = list(map(tuple, attribution.purchase_attribution(flat).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(got) == sorted(want)


def test_search_click_through(flat):
    rows, want = known(flat), collections.defaultdict(list)
    clicks = collections.defaultdict(list)
    for r in rows:
        if r["type"] == "click" and r["product"]:
            clicks[r["customer_id"], r["product"]].append(r["event_time"])
    for r in rows:
        term = _fold_one(r["query"])
        if r["type"] == "view" and r["product"] and term:
            hit = any(r["event_time"] <= t <= r["event_time"] + dt.timedelta(hours=24) for t in clicks[r["customer_id"], r["product"]])
            want[term].append((hit, r["position"]))
    got = {r.term: tuple(r)[1:] for r in attribution.search_click_through(flat).collect()}
    assert set(got) == {"red shoe", "café"} == set(want)
    for term, shown in want.items():
        places = [p for hit, p in shown if hit and p is not None]
        clicked = sum(hit for hit, _ in shown)
        assert got[term] == (len(shown), clicked, clicked / len(shown), pytest.approx(sum(places) / len(places)))
        assert 0 < clicked < len(shown)


def versions(rows):
    """One load per arrival date, in plain Python."""
    seen, out = collections.defaultdict(list), []
    for day in sorted({r["broker_time"].date() for r in rows}):
        new = collections.Counter()
        for r in rows:
            if r["broker_time"].date() == day and r["event_date"]:
                new[r["event_date"]] += 1
        for date, n in new.items():
            before = len(seen[date])
            seen[date] += [r for r in rows if r["broker_time"].date() == day and r["event_date"] == date]
            out.append((day, date, n, len(seen[date]), len({r["customer_id"] for r in seen[date]} - {None}),
                        sum(r["type"] == "purchase" for r in seen[date]), before > 0))
    return sorted(out)


def test_restated_summary(spark, flat, tmp_path):
    want, path = versions(as_dicts(flat)), str(tmp_path / "summary")
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.startswith("part-") and "event_date" in d}
    day = F.to_date("broker_time")
    restated.load_arrivals(flat.where(day < "2024-03-03"), path)
    restated.load_arrivals(flat.where(day < "2024-03-06"), path)
    # A load that breaks off leaves rows which do not count.
    with pytest.MonkeyPatch.context() as m:
        m.setattr(restated.Ledger, "note", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            restated.load_arrivals(flat, path)
    before = files()
    restated.load_arrivals(flat, path)
    new = files() - before
    touched = {d for a, d, *_ in want if a >= dt.date(2024, 3, 6)}
    assert {re.search(r"event_date=([^/]*)", f)[1] for f in new} == {str(d) for d in touched} and before <= files()
    restated.load_arrivals(flat, path)
    assert sorted(map(tuple, restated.restatements(spark, path).collect())) == want
    last = {d: (e, c, p) for _, d, _, e, c, p, _ in want}
    assert {r.event_date: (r.events, r.customers, r.purchases) for r in restated.current_summary(spark, path).collect()} == last


def test_no_events(spark, small_dir, tmp_path):
    none = raw_events(spark, small_dir).limit(0)
    restated.load_arrivals(none, f"{tmp_path}/x")
    assert restated.restatements(spark, f"{tmp_path}/x").isEmpty()
    assert attribution.purchase_attribution(none).isEmpty() and attribution.search_click_through(none).isEmpty()


@pytest.mark.parametrize("together", [128, 3])
def test_similar_products(spark, monkeypatch, together):
    rng = random.Random(together)
    monkeypatch.setattr(similar.common_customers, "__defaults__", (together,))
    rows = [(rng.choice([None, 1, *range(12)]), rng.choice([None, *range(30)])) for _ in range(300)] + [(99, p) for p in range(40)] + [(98, 500)]
    audience = collections.defaultdict(set)
    for customer, product in rows:
        if None not in (customer, product):
            audience[product].add(customer)
    want = []
    for a, own in audience.items():
        alike = sorted((-len(own & x) / len(own | x), b, len(own & x)) for b, x in audience.items() if b != a and own & x)
        want += [(a, k, b, n, -s) for k, (s, b, n) in enumerate(alike[:10], 1)]
    got = similar.similar_products(spark.createDataFrame(rows, "customer_id bigint, product bigint"))
    assert sorted(map(tuple, got.collect())) == sorted(want)
