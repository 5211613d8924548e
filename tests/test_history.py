"""Account versions, the sales cube and retention against brute force, with one account spread over tasks."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import random

import pytest

from conftest import as_dicts
from eventlane.operators import history

START = dt.datetime(2024, 3, 1)
CHANGES = "change_id bigint, customer_id bigint, change string, country string, segment string, changed_at timestamp"
EVENTS = ("topic string, partition int, offset bigint, customer_id bigint, event_time timestamp, event_date date, type string, "
          "product bigint")


@pytest.fixture(scope="module")
def changes(spark):
    """Made-up changes: most of one account, many at one instant, some delivered twice, in any order."""
    rng, rows = random.Random(8), []
    for k in range(900):
        change = rng.choice(["opened", "changed", "changed", "closed", "Closed"])
        gone = change == "closed"
        rows.append((k, rng.choice([7, 7, 7, *range(6)]), change, None if gone else rng.choice(["DE", " de", None, ""]),
                     None if gone else rng.choice(["consumer", None]), START + dt.timedelta(hours=rng.randrange(600))))
    rows += rng.sample(rows, 40)
    rng.shuffle(rows)
    return spark.createDataFrame(rows, CHANGES).repartition(5).cache()


@pytest.fixture(scope="module")
def flat(spark):
    """Made-up events, most of customer 7 and many at the instant of a change."""
    rng, rows = random.Random(9), []
    for k in range(1500):
        time = START + dt.timedelta(hours=rng.randrange(-20, 620)) if rng.random() < 0.95 else None
        rows.append(("t", k % 3, k, rng.choice([7, 7, *range(9), None]), time, time and time.date(),
                     rng.choice(["purchase", "purchase", "view", None]), rng.choice([1, 2, 3, 4, None])))
    return spark.createDataFrame(rows, EVENTS).repartition(5).cache()


def versions(changes) -> list[tuple]:
    """(customer_id, version_no, valid_from, valid_to, country, segment), one change after the other."""
    out, feed = [], sorted({tuple(r) for r in changes.collect()}, key=lambda r: (r[1], r[5], r[0]))
    for customer, rows in itertools.groupby(feed, key=lambda r: r[1]):
        held, number, since = None, 0, None
        for at, same in itertools.groupby(rows, key=lambda r: r[5]):
            *_, (_, _, change, country, segment, _) = same
            state = None if change == "closed" else (country, segment)
            if state == held:
                continue
            if held:
                out.append((customer, number, since, at, *held))
            number, held, since = number + (state is not None), state, at
        if held:
            out.append((customer, number, since, None, *held))
    return out


@pytest.mark.parametrize("parts", ["1", "13"])
def test_account_history(spark, changes, parts):
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        got = [tuple(r) for r in history.account_history(changes).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want = versions(changes)
    assert len(want) > 300 and sorted(got, key=lambda r: r[:2]) == want
    assert history.account_history(changes.limit(0)).count() == 0


def test_sales_cube(spark, changes, flat):
    products = spark.createDataFrame([(1, "toys", 100), (2, "Toys", 250), (3, None, 0)], "product_id bigint, category string, price_cents bigint")
    catalog = {r.product_id: r for r in products.collect()}
    first = flat.where("offset % 10 <> 3").select("partition", "offset")
    held, want = versions(changes), collections.defaultdict(list)
    for r in as_dicts(flat):
        if r["type"] != "purchase" or r["event_time"] is None or r["offset"] % 10 == 3:
            continue
        country = [v[4] for v in held if v[0] == r["customer_id"] and v[2] <= r["event_time"] and (v[3] is None or r["event_time"] < v[3])]
        code = (country[0] or "").strip().upper() if country else ""
        item = catalog.get(r["product"])
        for day, place, all_categories in itertools.product([r["event_date"], None], [code or "unknown", None], [False, True]):
            category = item.category if item and not all_categories else None
            want[day, place, category, all_categories].append((r["customer_id"], item.price_cents if item else 0))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in history.sales_cube(flat, first, products, history.account_history(changes)).collect()}
    assert got == {k: (len(v), len({c for c, _ in v} - {None}), sum(p for _, p in v)) for k, v in want.items()}
    assert {k[1] for k in got} == {"DE", "unknown", None}


def test_retention_cohorts(flat):
    days = collections.defaultdict(set)
    for r in as_dicts(flat):
        if r["customer_id"] is not None and r["event_date"]:
            days[r["customer_id"]].add(r["event_date"])
    sizes = collections.Counter(min(d) for d in days.values())
    active = collections.Counter((min(d), (x - min(d)).days) for d in days.values() for x in d)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in history.retention_cohorts(flat).collect()}
    assert got == {(c, n): (k, sizes[c], k / sizes[c]) for (c, n), k in active.items()}
