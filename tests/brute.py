"""Brute-force Python versions of the jobs, for comparison in tests.

They follow the rules in plain Python, row by row, with the standard json
module as the definition of JSON, and are only fit for small inputs.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone

PACKAGE = 987
WS = " \t\r\n"


def loads(text):
    """(ok, value) per Python's json; repeated keys keep the last value."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text)
    except (ValueError, RecursionError):
        return False, None


def canon(v) -> str:
    """Canonical JSON text, so values holding NaN still compare equal."""
    return json.dumps(v, sort_keys=True)


def verdict(text):
    if text.strip(WS) == "":
        return "blank"
    ok, v = loads(text)
    if not ok:
        return "malformed"
    return "object" if isinstance(v, dict) else "not_object"


def is_int64(v):
    return isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63


def get_str(d, k):
    v = d.get(k) if isinstance(d, dict) else None
    return v if isinstance(v, str) else None


def get_long(d, k):
    v = d.get(k) if isinstance(d, dict) else None
    return v if is_int64(v) else None


TIME_RE = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?", re.ASCII)


def event_time(text):
    if text is None:
        return None
    m = TIME_RE.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        micro = int((frac or ".0")[1:].ljust(6, "0"))
        if zone in (None, "Z"):
            tz = timezone.utc
        else:
            sign = 1 if zone[0] == "+" else -1
            oh, om = int(zone[1:3]), int(zone[4:6])
            if oh > 18 or om > 59:
                return None
            tz = timezone(sign * timedelta(hours=oh, minutes=om))
        t = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micro, tzinfo=tz)
    except ValueError:
        return None
    return t.astimezone(timezone.utc).replace(tzinfo=None)


def flatten(records):
    """records: dicts with key, value (bytes), topic, partition, offset, timestamp."""
    out = []
    for r in records:
        if r["topic"] != "web.clickstream.raw.events":
            continue
        text = r["value"].decode("utf-8", "replace") if r["value"] is not None else None
        ok, v = loads(text)
        if not ok or not isinstance(v, dict):
            continue
        kok, k = loads(r["key"].decode("utf-8", "replace") if r["key"] is not None else None)
        ev = v.get("event") if isinstance(v.get("event"), dict) else None
        row = {
            "topic": r["topic"], "partition": r["partition"], "offset": r["offset"],
            "broker_time": r["timestamp"],
            "event_id": get_long(k, "id") if kok and isinstance(k, dict) else None,
            "type": get_str(v, "type"), "package_id": get_str(v, "package_id"),
            "user_agent": get_str(ev, "user_agent"), "ip": get_str(ev, "ip"),
            "customer_id": get_long(ev, "customer_id"), "timestamp_text": get_str(ev, "timestamp"),
            "page": get_str(ev, "page"), "query": get_str(ev, "query"), "product": get_long(ev, "product"),
            "referrer": get_str(ev, "referrer"), "position": get_long(ev, "position"),
        }
        row["event_time"] = event_time(row["timestamp_text"])
        row["event_date"] = row["event_time"].date() if row["event_time"] else None
        out.append(row)
    return out


def dedupe_requests(requests):
    best = {}
    for r in requests:
        key = (r["received_at"], r["body"])
        cur = best.get(r["request_id"])
        if cur is None or key < (cur["received_at"], cur["body"]):
            best[r["request_id"]] = r
    return best


def elements(requests):
    """(request_id, pos, ok, value, body) for each element of each kept request."""
    out = []
    for rid, r in dedupe_requests(requests).items():
        ok, v = loads(r["body"])
        if ok and isinstance(v, list):
            for i, e in enumerate(v):
                out.append((rid, i, True, e, r["body"]))
        else:
            out.append((rid, 0, ok, v, r["body"]))
    return out


def is_valid(ok, v):
    return ok and isinstance(v, dict) and all(k in v for k in ("type", "package_id", "event"))


def violations(ok, v):
    if not (ok and isinstance(v, dict)):
        return ["not_an_object"]
    out = []
    for f in ("type", "package_id"):
        if f not in v:
            out.append(f + ":missing")
        elif v[f] is None:
            out.append(f + ":null")
        elif not isinstance(v[f], str):
            out.append(f + ":not_string")
    if "event" not in v:
        out.append("event:missing")
        return out
    if v["event"] is None:
        out.append("event:null")
        return out
    if not isinstance(v["event"], dict):
        out.append("event:not_object")
        return out
    ev = v["event"]
    for name, kind, req in (("user_agent", "s", True), ("ip", "s", True), ("customer_id", "l", False),
                            ("timestamp", "s", True), ("page", "s", False), ("query", "s", False),
                            ("product", "l", False), ("referrer", "s", False), ("position", "l", False)):
        lab = "event." + name
        if kind == "s":
            if name not in ev:
                if req:
                    out.append(lab + ":missing")
            elif ev[name] is None:
                if req:
                    out.append(lab + ":null")
            elif not isinstance(ev[name], str):
                out.append(lab + ":not_string")
        else:
            if name in ev and ev[name] is not None and not is_int64(ev[name]):
                out.append(lab + ":not_long")
    return out


def packages(lines, offsets=None):
    """Per source, object lines from the offset in line order: [(source, line_no, n)]."""
    by_src = {}
    for r in lines:
        by_src.setdefault(r["source"], []).append(r)
    out = []
    for src, rows in by_src.items():
        start = (offsets or {}).get(src, 0)
        n = 0
        for r in sorted(rows, key=lambda x: x["line_no"]):
            if r["line_no"] < start:
                continue
            ok, v = loads(r["value"])
            if ok and isinstance(v, dict):
                out.append((src, r["line_no"], n, v))
                n += 1
    return out
