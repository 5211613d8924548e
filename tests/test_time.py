"""Event-time parsing: the accepted ISO spellings, and null for anything else."""

from __future__ import annotations

import datetime as dt

from eventlane.functions.time import parse_event_time

CASES = {
    "2024-03-05T08:15:00Z": dt.datetime(2024, 3, 5, 8, 15),
    "2024-03-05T08:15:00.123456": dt.datetime(2024, 3, 5, 8, 15, 0, 123456),
    "2024-03-05T08:15:00+02:00": dt.datetime(2024, 3, 5, 6, 15),
    "2024-03-05T08:15:00.1-05:30": dt.datetime(2024, 3, 5, 13, 45, 0, 100000),
    "2024-03-05T08:15:00.123Z": dt.datetime(2024, 3, 5, 8, 15, 0, 123000),
    "bad": None,
    "2024": None,
    "2024-02-30T08:15:00Z": None,
    "2024-03-05T24:00:00Z": None,
    "2024-03-05T08:15:60Z": None,
    "2024-03-05T08:15:00.1234567Z": None,
    "2024-03-05 08:15:00Z": None,
    "2024-03-05T08:15:00Z\n": None,
    "2024-03-05T08:15:00+0200": None,
    "２０２４-03-05T08:15:00Z": None,
}


def test_event_times(spark):
    df = spark.createDataFrame([(k,) for k in CASES], "t string")
    got = {r.t: r.ts for r in df.select("t", parse_event_time("t").alias("ts")).collect()}
    for text, expected in CASES.items():
        assert got[text] == expected, text
