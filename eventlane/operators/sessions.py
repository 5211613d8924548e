"""Sessions: a known customer's events split by more than 30 minutes of inactivity.

Sessions come from one skew-safe sorted pass per customer (see sequence.py):
each event learns the previous event time of its customer, a gap over the
limit starts a session, and a running count of starts numbers the sessions.
The per-session figures are then a plain grouped aggregation, which Spark
combines partially per task, so one endless bot session is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlane.operators.sequence import ordered_segments

SESSION_GAP_SECONDS = 30 * 60
EVENT_ORDER = ["event_time", "topic", "partition", "offset"]


def session_events(flat: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Known-customer events with a readable time, tagged with `session_no` (1-based per customer)."""
    f = flat.where(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
    f = f.select("customer_id", "event_time", "topic", "partition", "offset", "type", "product")

    def opens_session(t):
        gap_us = F.unix_micros(t["event_time"]) - F.unix_micros(t["prev_event_time"])
        return t["prev_event_time"].isNull() | (gap_us > gap_seconds * 1_000_000)

    return ordered_segments(f, "customer_id", EVENT_ORDER, ["event_time"], opens_session, "session_no")


def sessions(flat: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per session: customer_id, session_start, session_end (last event + gap), events, and
    last_event_time, has_purchase for session metrics."""
    ev = session_events(flat, gap_seconds)
    s = ev.groupBy("customer_id", "session_no").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("last_event_time"),
        F.count(F.lit(1)).alias("events"),
        F.max(F.coalesce(F.col("type") == "purchase", F.lit(False))).alias("has_purchase"),
    )
    return s.withColumn("session_end", F.col("last_event_time") + F.make_dt_interval(secs=F.lit(gap_seconds)))


def sessionize(flat: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """customer_id, session_start, session_end, events."""
    return sessions(flat, gap_seconds).select("customer_id", "session_start", "session_end", "events")


def session_durations(flat: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    s = sessions(flat, gap_seconds)
    dur = (F.unix_micros("last_event_time") - F.unix_micros("session_start")) / 1_000_000
    return s.withColumn("duration_seconds", dur).withColumn("session_date", F.to_date("session_start"))


def session_metrics_daily(flat: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per session date: sessions, mean events and duration, bounces, sessions with a purchase."""
    s = session_durations(flat, gap_seconds)
    return s.groupBy("session_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("events").alias("avg_events"),
        F.avg("duration_seconds").alias("avg_duration_seconds"),
        F.count_if(F.col("events") == 1).alias("bounces"),
        F.count_if("has_purchase").alias("purchase_sessions"),
    )


def approx_session_quantiles(flat: DataFrame, accuracy: int = 10000,
                             gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per session date: exact session count and approximate p50, p90, p99 of duration.

    percentile_approx keeps a bounded quantile summary per group (rank error
    about 1/accuracy) and always returns an observed duration.
    """
    s = session_durations(flat, gap_seconds)
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy)
    agg = s.groupBy("session_date").agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
    return agg.select(
        "session_date", "sessions",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def session_paths(flat: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per session: session_date and path, its event types in order up to the first purchase.

    Each hour of a session is put in order by itself, so even an endless session is sorted by many tasks.
    """
    ev = session_events(flat, gap_seconds)
    upto = lambda types: F.when(F.array_position(types, "purchase") > 0, F.slice(types, 1, F.array_position(types, "purchase").cast("int"))).otherwise(types)
    in_order = F.array_sort(F.collect_list(F.struct(*EVENT_ORDER, "type")))
    hours = ev.groupBy("customer_id", "session_no", F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.min("event_time").alias("start"), F.transform(in_order, lambda e: e["type"]).alias("types"))
    whole = hours.groupBy("customer_id", "session_no").agg(
        F.min("start").alias("start"), F.array_sort(F.collect_list(F.struct("hour", upto(F.col("types")).alias("types")))).alias("hours"))
    return whole.select(F.to_date("start").alias("session_date"), upto(F.flatten(F.transform("hours", lambda h: h["types"]))).alias("path"))


def session_funnel_paths(flat: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per session date and distinct path: sessions, whether they bought, and the path's rank that day (ties share one)."""
    paths = session_paths(flat, gap_seconds).groupBy("session_date", "path").agg(F.count("*").alias("sessions"))
    # Ranks come from how many paths a day has of each count, not from a window over all its paths.
    more = Window.partitionBy("session_date").orderBy(F.desc("sessions")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = paths.groupBy("session_date", "sessions").agg(F.count("*").alias("paths")) \
        .select("session_date", "sessions", (F.coalesce(F.sum("paths").over(more), F.lit(0)) + 1).alias("rank"))
    bought = F.coalesce(F.element_at("path", -1) == "purchase", F.lit(False))
    return paths.join(ranks, ["session_date", "sessions"]).select("session_date", "path", "sessions", bought.alias("bought"), "rank")
