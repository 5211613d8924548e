"""Further jobs compared with brute-force Python over the sf0.01 tables."""

from __future__ import annotations

import collections
import datetime as dt
import json
import re

import pytest

import brute as B
from conftest import as_dicts, read_rows
from eventlane.plans import analytics, topics


@pytest.fixture(scope="module")
def flat(mid_dir):
    return B.flatten(read_rows(mid_dir, "topic_records"))


def _dated(flat):
    return [r for r in flat if r["event_date"] is not None]


def test_conversion_funnel(spark, mid_dir, flat):
    days = collections.defaultdict(lambda: collections.defaultdict(set))
    for r in _dated(flat):
        if r["customer_id"] is None:
            continue
        d = days[r["event_date"]]
        d["all"].add(r["customer_id"])
        if r["type"] in ("view", "click", "purchase"):
            d[r["type"]].add(r["customer_id"])
    got = {r["event_date"]: r for r in as_dicts(analytics.conversion_funnel_daily(spark, mid_dir))}
    assert set(got) == set(days)
    for k, d in days.items():
        g = got[k]
        assert (g["customers"], g["viewers"], g["clickers"], g["buyers"]) == (
            len(d["all"]), len(d["view"]), len(d["click"]), len(d["purchase"]))


def test_customer_activity(spark, mid_dir, flat):
    per = collections.defaultdict(list)
    for r in flat:
        if r["customer_id"] is not None:
            per[r["customer_id"]].append(r)
    got = {r["customer_id"]: r for r in as_dicts(analytics.customer_activity(spark, mid_dir))}
    assert set(got) == set(per)
    for c, rows in per.items():
        times = [r["event_time"] for r in rows if r["event_time"] is not None]
        g = got[c]
        assert g["events"] == len(rows)
        assert g["first_event_time"] == (min(times) if times else None)
        assert g["active_days"] == len({r["event_date"] for r in rows if r["event_date"]})
        assert g["purchases"] == sum(r["type"] == "purchase" for r in rows)


def test_late_events(spark, mid_dir, flat):
    per = collections.defaultdict(list)
    for r in flat:
        per[r["broker_time"].astimezone(dt.timezone.utc).date()].append(r)
    got = {r["arrival_date"]: r for r in as_dicts(analytics.late_event_report(spark, mid_dir))}
    assert set(got) == set(per)
    for d, rows in per.items():
        delays = [(r["broker_time"].astimezone(dt.timezone.utc).replace(tzinfo=None) - r["event_time"]).total_seconds()
                  for r in rows if r["event_time"] is not None]
        g = got[d]
        assert g["events"] == len(rows)
        assert g["late_events"] == sum(x > 3600 for x in delays)
        assert g["max_delay_seconds"] == (int(max(delays) // 1) if delays else None)


def test_referrers(spark, mid_dir, flat):
    counts = collections.Counter()
    for r in _dated(flat):
        ref = r["referrer"]
        if ref is None or ref.strip() == "":
            cls, host = "none", None
        elif ref.startswith("/"):
            cls, host = "internal", None
        elif ref.lower().startswith(("http://", "https://")):
            cls = "external"
            host = re.match(r"[^/?#:]*", ref.split("://", 1)[1]).group(0).lower()
        else:
            cls, host = "other", None
        counts[(r["event_date"], cls, host)] += 1
    got = {(r["event_date"], r["ref_class"], r["host"]): r["events"] for r in as_dicts(analytics.referrer_sources(spark, mid_dir))}
    assert got == dict(counts)


def test_top_products_and_agents(spark, mid_dir, flat):
    views = collections.defaultdict(collections.Counter)
    agents = collections.defaultdict(collections.Counter)
    for r in _dated(flat):
        if r["product"] is not None and r["type"] == "view":
            views[r["event_date"]][r["product"]] += 1
        if r["user_agent"] is not None:
            agents[r["event_date"]][r["user_agent"]] += 1
    got = collections.defaultdict(list)
    for r in as_dicts(analytics.top_products_daily(spark, mid_dir)):
        got[r["event_date"]].append((r["rank"], r["product"], r["views"]))
    for d, c in views.items():
        top = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        assert sorted(got[d]) == [(i + 1, p, v) for i, (p, v) in enumerate(top)]
    ga = collections.defaultdict(list)
    for r in as_dicts(analytics.top_user_agents(spark, mid_dir)):
        ga[r["event_date"]].append((r["rank"], r["user_agent"], r["events"], round(r["share"], 12)))
    for d, c in agents.items():
        top = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:5]
        total = sum(c.values())
        assert sorted(ga[d]) == [(i + 1, a, v, round(v / total, 12)) for i, (a, v) in enumerate(top)]


def test_shared_ips_and_lookups(spark, mid_dir, flat):
    per = collections.defaultdict(list)
    for r in flat:
        if r["ip"] is not None:
            per[r["ip"]].append(r)
    expected = {}
    for ip, rows in per.items():
        cs = {r["customer_id"] for r in rows if r["customer_id"] is not None}
        if len(cs) >= 2:
            expected[ip] = (len(cs), len(rows), sum(r["customer_id"] is None for r in rows))
    got = {r["ip"]: (r["customers"], r["events"], r["anonymous_events"]) for r in as_dicts(analytics.shared_ip_addresses(spark, mid_dir))}
    assert got == expected
    accounts = {a["customer_id"]: a for a in read_rows(mid_dir, "accounts")}
    lc = {(r["topic"], r["partition"], r["offset"]): r for r in as_dicts(analytics.lookup_customers(spark, mid_dir))}
    assert len(lc) == len(flat)
    for r in flat:
        g = lc[(r["topic"], r["partition"], r["offset"])]
        a = accounts.get(r["customer_id"])
        assert g["has_account"] == (a is not None)
        assert g["country"] == (a["country"] if a else None)
    products = {p["product_id"]: p for p in read_rows(mid_dir, "products")}
    lp = as_dicts(analytics.lookup_products(spark, mid_dir))
    assert len(lp) == sum(r["product"] is not None for r in flat)
    for g in lp:
        p = products.get(g["product"])
        assert g["in_catalog"] == (p is not None) and g["price_cents"] == (p["price_cents"] if p else None)


def test_country_and_category(spark, mid_dir, flat):
    accounts = {a["customer_id"]: a for a in read_rows(mid_dir, "accounts")}
    products = {p["product_id"]: p for p in read_rows(mid_dir, "products")}
    cc = collections.defaultdict(lambda: [0, set()])
    cat = collections.defaultdict(lambda: [0, 0, 0])
    for r in _dated(flat):
        a = accounts.get(r["customer_id"]) if r["customer_id"] is not None else None
        code = (a["country"] or "").strip().upper() if a else ""
        k = (r["event_date"], code or "unknown")
        cc[k][0] += 1
        if r["customer_id"] is not None:
            cc[k][1].add(r["customer_id"])
        if r["product"] is not None and r["type"] == "purchase":
            p = products.get(r["product"])
            e = cat[(r["event_date"], p["category"] if p else None)]
            e[0] += 1
            e[1] += p["price_cents"] if p else 0
            e[2] += 0 if p else 1
    got = {(r["event_date"], r["country_code"]): (r["events"], r["customers"]) for r in as_dicts(analytics.country_daily_activity(spark, mid_dir))}
    assert got == {k: (v[0], len(v[1])) for k, v in cc.items()}
    got = {(r["event_date"], r["category"]): (r["purchases"], r["revenue_cents"], r["unknown_products"])
           for r in as_dicts(analytics.category_revenue_daily(spark, mid_dir))}
    assert got == {k: tuple(v) for k, v in cat.items()}


def test_hourly_and_sliding(spark, mid_dir, flat):
    hours = collections.defaultdict(list)
    slides = collections.Counter()
    for r in flat:
        t = r["event_time"]
        if t is None:
            continue
        hours[t.replace(minute=0, second=0, microsecond=0)].append(r)
        q = t.replace(minute=(t.minute // 15) * 15, second=0, microsecond=0)
        for i in range(4):
            slides[(q - dt.timedelta(minutes=15 * i), r["type"])] += 1
    got = {r["window_start"]: (r["active_users"], r["events"]) for r in as_dicts(analytics.hourly_active_users(spark, mid_dir))}
    assert got == {h: (len({r["customer_id"] for r in rs if r["customer_id"] is not None}), len(rs)) for h, rs in hours.items()}
    got = {(r["window_start"], r["type"]): r["events"] for r in as_dicts(analytics.sliding_window_counts(spark, mid_dir))}
    assert got == dict(slides)


def test_package_integrity(spark, mid_dir, flat):
    recs = {(r["topic"], r["partition"], r["offset"]): r for r in read_rows(mid_dir, "topic_records")}
    per = collections.defaultdict(list)
    for r in flat:
        if r["package_id"] is not None:
            per[r["package_id"]].append(r)
    got = {r["package_id"]: r for r in as_dicts(analytics.package_integrity(spark, mid_dir))}
    assert set(got) == set(per)
    for p, rows in per.items():
        pairs = {(recs[(r["topic"], r["partition"], r["offset"])]["key"], recs[(r["topic"], r["partition"], r["offset"])]["value"]) for r in rows}
        g = got[p]
        assert g["records"] == len(rows)
        assert g["distinct_events"] == len({r["event_id"] for r in rows if r["event_id"] is not None})
        assert g["repeated_records"] == len(rows) - len(pairs)
        assert g["partitions"] == len({r["partition"] for r in rows})


def _schema_id(rec):
    for h in rec["headers"] or []:
        if h["key"] == "schema_id":
            t = h["value"].decode("utf-8", "replace").strip()
            return int(t) if re.fullmatch(r"[+-]?\d{1,9}", t) else None
    return None


def test_schema_decoding(spark, mid_dir, flat):
    recs = [r for r in read_rows(mid_dir, "topic_records") if r["topic"] == "web.clickstream.raw.events"]
    fl = {(r["topic"], r["partition"], r["offset"]): r for r in flat}
    versions = {s["schema_id"]: s["version"] for s in read_rows(mid_dir, "schema_versions") if s["subject"].endswith("-value")}
    ev = {(r["topic"], r["partition"], r["offset"]): r for r in as_dicts(topics.evolve_events(spark, mid_dir))}
    by2 = {(r["topic"], r["partition"], r["offset"]): r for r in as_dicts(topics.decode_by_schema_id(spark, mid_dir))}
    enr = {(r["topic"], r["partition"], r["offset"]): r for r in as_dicts(topics.enrich_publish(spark, mid_dir))}
    exp_ev, exp_2 = set(), set()
    for r in recs:
        k = (r["topic"], r["partition"], r["offset"])
        sid = _schema_id(r)
        if k not in fl or sid not in versions:
            continue
        exp_ev.add(k)
        f = fl[k]
        assert ev[k]["schema_version"] == versions[sid]
        assert enr[k]["schema_id"] == sid and enr[k]["correlation_id"] == f["package_id"]
        older = versions[sid] == 1
        assert ev[k]["referrer"] == (None if older else f["referrer"])
        assert ev[k]["customer_id"] == f["customer_id"] and enr[k]["ev_position"] == (None if older else f["position"])
        if sid == 2:
            exp_2.add(k)
            assert by2[k]["user_agent"] == f["user_agent"] and by2[k]["product"] == f["product"]
    assert set(ev) == exp_ev == set(enr)
    assert set(by2) == exp_2
    assert "referrer" not in next(iter(by2.values()))


def test_decode_events_all_records(spark, mid_dir, flat):
    recs = [r for r in read_rows(mid_dir, "topic_records") if r["topic"] == "web.clickstream.raw.events"]
    got = {(r["topic"], r["partition"], r["offset"]): r for r in as_dicts(topics.decode_events(spark, mid_dir))}
    assert len(got) == len({(r["topic"], r["partition"], r["offset"]) for r in recs})
    fl = {(r["topic"], r["partition"], r["offset"]): r for r in flat}
    for k, g in got.items():
        f = fl.get(k)
        if f is None:
            assert g["type"] is None and g["event"] is None
        else:
            assert g["type"] == f["type"]
            if g["event"] is not None:
                assert g["event"]["ip"] == f["ip"] and g["event"]["position"] == f["position"]


def test_bot_traffic(spark, mid_dir, flat):
    def cls(ua):
        if ua is None or ua.strip() == "":
            return "unknown"
        if re.search(r"(?i)(bot|crawler|spider|monitor|scraper|curl|wget|python-requests|headless)", ua):
            return "bot"
        if re.match(r"(?i)shopapp-", ua):
            return "app"
        return "browser" if ua.startswith("Mozilla/") else "other"

    counts = collections.Counter()
    days = collections.Counter()
    for r in _dated(flat):
        counts[(r["event_date"], cls(r["user_agent"]))] += 1
        days[r["event_date"]] += 1
    got = {(r["event_date"], r["agent_class"]): (r["events"], r["share"]) for r in as_dicts(analytics.bot_traffic_daily(spark, mid_dir))}
    assert {k: v[0] for k, v in got.items()} == dict(counts)
    for (d, _), (e, share) in got.items():
        assert abs(share - e / days[d]) < 1e-12


def test_package_latency(spark, mid_dir, flat):
    per = collections.defaultdict(list)
    for r in flat:
        if r["package_id"] is not None:
            per[r["package_id"]].append(r)
    got = {r["package_id"]: r for r in as_dicts(analytics.package_latency(spark, mid_dir))}
    assert set(got) == set(per)
    for p, rows in per.items():
        times = [r["event_time"] for r in rows if r["event_time"] is not None]
        last = max(r["broker_time"] for r in rows).astimezone(dt.timezone.utc).replace(tzinfo=None)
        g = got[p]
        assert g["events"] == len(rows)
        if times:
            assert abs(g["latency_seconds"] - (last - min(times)).total_seconds()) < 1e-6
        else:
            assert g["latency_seconds"] is None
