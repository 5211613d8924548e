"""Batch analytics over flattened raw events (the output of flatten_events).

All are grouped aggregations: Spark aggregates partially on each task before
the shuffle, so a customer or a day holding a large share of the events costs
one partial row per task, not a hot reducer.  Distinct counts are computed as
(group, value) de-duplication followed by a count, which Spark plans as two
partial aggregations rather than one set per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlane.functions.json import trim_space

VIEW, CLICK, PURCHASE = "view", "click", "purchase"


def _is(t: str) -> Column:
    return F.coalesce(F.col("type") == t, F.lit(False))


def unique_users_daily(flat: DataFrame) -> DataFrame:
    """Per event day: distinct known customers, events, anonymous events."""
    f = flat.where(F.col("event_date").isNotNull())
    return f.groupBy("event_date").agg(
        F.count_distinct("customer_id").alias("unique_users"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("customer_id").isNull()).alias("anonymous_events"),
    )


def hourly_active_users(flat: DataFrame) -> DataFrame:
    """Per UTC hour of event time: distinct known customers and events."""
    f = flat.where(F.col("event_time").isNotNull())
    return f.groupBy(F.date_trunc("hour", "event_time").alias("window_start")).agg(
        F.count_distinct("customer_id").alias("active_users"),
        F.count(F.lit(1)).alias("events"),
    )


def business_metrics(flat: DataFrame) -> DataFrame:
    """Per event day: views, clicks, purchases, searches, anonymous and all events."""
    f = flat.where(F.col("event_date").isNotNull())
    return f.groupBy("event_date").agg(
        F.count_if(_is(VIEW)).alias("views"),
        F.count_if(_is(CLICK)).alias("clicks"),
        F.count_if(_is(PURCHASE)).alias("purchases"),
        F.count_if(F.col("query").isNotNull()).alias("searches"),
        F.count_if(F.col("customer_id").isNull()).alias("anonymous"),
        F.count(F.lit(1)).alias("events"),
    )


def conversion_funnel_daily(flat: DataFrame) -> DataFrame:
    """Per event day: known customers active, viewing, clicking and buying."""
    f = flat.where(F.col("event_date").isNotNull() & F.col("customer_id").isNotNull())
    # One row per (day, customer) first, then plain counts: no distinct sets per day.
    per_customer = f.groupBy("event_date", "customer_id").agg(
        F.max(_is(VIEW)).alias("v"), F.max(_is(CLICK)).alias("c"), F.max(_is(PURCHASE)).alias("p")
    )
    return per_customer.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if("v").alias("viewers"),
        F.count_if("c").alias("clickers"),
        F.count_if("p").alias("buyers"),
    )


def customer_activity(flat: DataFrame) -> DataFrame:
    """Per known customer: events, first and last event time, active days, purchases."""
    f = flat.where(F.col("customer_id").isNotNull())
    return f.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.count_distinct("event_date").alias("active_days"),
        F.count_if(_is(PURCHASE)).alias("purchases"),
    )


def late_event_report(flat: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per arrival day: events, unreadable times, events later than the allowance, worst delay."""
    # Whole microseconds keep the comparison and the rounding exact.
    delay_us = F.unix_micros("broker_time") - F.unix_micros("event_time")
    return flat.groupBy(F.to_date("broker_time").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_time").isNull()).alias("unreadable_time"),
        F.count_if(delay_us > late_after_seconds * 1_000_000).alias("late_events"),
        F.max(F.floor(delay_us / 1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )


def package_integrity(records: DataFrame) -> DataFrame:
    """Per package id on the raw topic: records, distinct events, repeated deliveries, partitions, arrival span.

    One pass over the records: the value is parsed once for its package id and
    the key for its event id, while repeats compare the raw key and value
    bytes (as a 128-bit pair of hashes), so no join back to the records is needed.
    """
    from eventlane.operators.decode import RAW_TOPIC, key_event_id, with_parsed_value
    from eventlane.functions.json import string_at

    raw = with_parsed_value(records.where(F.col("topic") == RAW_TOPIC)).where("_is_object")
    rows = raw.select(
        string_at("_v", "package_id").alias("package_id"),
        key_event_id().alias("event_id"),
        "partition",
        F.col("timestamp").alias("broker_time"),
        F.xxhash64("key", "value").alias("_h1"),
        F.hash("key", "value").alias("_h2"),
    ).where(F.col("package_id").isNotNull())
    return rows.groupBy("package_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("event_id").alias("distinct_events"),
        (F.count(F.lit(1)) - F.count_distinct("_h1", "_h2")).alias("repeated_records"),
        F.count_distinct("partition").alias("partitions"),
        F.min("broker_time").alias("first_arrival"),
        F.max("broker_time").alias("last_arrival"),
    )


def referrer_class(ref: Column) -> Column:
    t = trim_space(ref)
    low = F.lower(ref)
    return (
        F.when(ref.isNull() | (t == ""), "none")
        .when(ref.startswith("/"), "internal")
        .when(low.startswith("http://") | low.startswith("https://"), "external")
        .otherwise("other")
    )


def referrer_host(ref: Column) -> Column:
    return F.lower(F.regexp_extract(ref, "(?i)^https?://([^/?#:]*)", 1))


def referrer_sources(flat: DataFrame) -> DataFrame:
    """Per event day, referrer class and external host: events."""
    f = flat.where(F.col("event_date").isNotNull())
    cls = referrer_class(F.col("referrer"))
    f = f.select("event_date", cls.alias("ref_class"), "referrer")
    host = F.when(F.col("ref_class") == "external", referrer_host(F.col("referrer")))
    return f.groupBy("event_date", "ref_class", host.alias("host")).agg(F.count(F.lit(1)).alias("events"))


# Buckets per group for top-k: each bucket's own top k are the only candidates.
TOP_K_BUCKETS = 512


def top_k_per_group(df: DataFrame, group: str, item: str, order, k: int,
                    buckets: int = TOP_K_BUCKETS) -> DataFrame:
    """Rows ranked 1..k per group, exactly, without one window over a whole group.

    A day can hold millions of distinct user agents; ranking them in one
    window puts the whole day in one task.  Items are hashed into buckets, the
    top k of each (group, bucket) are kept (a window over a bounded bucket),
    and the final ranking runs over at most k * buckets candidates per group.
    The order must be total (break ties by the item) for the result to be exact.
    """
    bucket = F.pmod(F.xxhash64(F.col(item)), F.lit(buckets))
    local = Window.partitionBy(group, "_bucket").orderBy(*order)
    cand = df.withColumn("_bucket", bucket).withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    final = Window.partitionBy(group).orderBy(*order)
    ranked = cand.withColumn("rank", F.row_number().over(final).cast("int"))
    return ranked.where(F.col("rank") <= k).drop("_bucket", "_r")


def top_products_daily(flat: DataFrame, k: int = 10) -> DataFrame:
    """Per event day, the k most viewed products (ties: smaller id); rank 1..k."""
    f = flat.where(F.col("event_date").isNotNull() & F.col("product").isNotNull() & _is(VIEW))
    counts = f.groupBy("event_date", "product").agg(F.count(F.lit(1)).alias("views"))
    ranked = top_k_per_group(counts, "event_date", "product", [F.desc("views"), F.asc("product")], k)
    return ranked.select("event_date", "rank", "product", "views")


def top_user_agents(flat: DataFrame, k: int = 5) -> DataFrame:
    """Per event day, the k user agents with most events and their share of the day."""
    f = flat.where(F.col("event_date").isNotNull() & F.col("user_agent").isNotNull())
    counts = f.groupBy("event_date", "user_agent").agg(F.count(F.lit(1)).alias("events"))
    ranked = top_k_per_group(counts, "event_date", "user_agent", [F.desc("events"), F.asc("user_agent")], k)
    # Day totals as their own (partial) aggregation: one row per day.
    days = f.groupBy("event_date").agg(F.count(F.lit(1)).alias("_day"))
    return ranked.join(days, "event_date").select(
        "event_date", "rank", "user_agent", "events", (F.col("events") / F.col("_day")).alias("share"),
    )


def shared_ip_addresses(flat: DataFrame) -> DataFrame:
    """Addresses used by two or more known customers, with event counts."""
    f = flat.where(F.col("ip").isNotNull())
    agg = f.groupBy("ip").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("customer_id").isNull()).alias("anonymous_events"),
    )
    return agg.where(F.col("customers") >= 2)


def lookup_customers(flat: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every event with its account's country and segment; events without an account are kept."""
    acc = accounts.select(
        F.col("customer_id").alias("_acc_id"), "country", "segment"
    )
    j = flat.join(acc, flat["customer_id"] == acc["_acc_id"], "left")
    return j.select(
        "topic", "partition", "offset", "customer_id", "country", "segment",
        F.col("_acc_id").isNotNull().alias("has_account"),
    )


def lookup_products(flat: DataFrame, products: DataFrame) -> DataFrame:
    """Every event naming a product, with catalog category and price; unknown products kept."""
    f = flat.where(F.col("product").isNotNull())
    cat = products.select(F.col("product_id").alias("_pid"), "category", "price_cents")
    j = f.join(cat, f["product"] == cat["_pid"], "left")
    return j.select(
        "topic", "partition", "offset", "product", "category", "price_cents",
        F.col("_pid").isNotNull().alias("in_catalog"),
    )


def country_daily_activity(flat: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per event day and normalized account country: events and distinct customers."""
    f = flat.where(F.col("event_date").isNotNull()).select("event_date", "customer_id")
    acc = accounts.select(F.col("customer_id").alias("_acc_id"), "country")
    j = f.join(acc, f["customer_id"] == acc["_acc_id"], "left")
    code = F.upper(trim_space(F.col("country")))
    code = F.when(F.col("_acc_id").isNull() | code.isNull() | (code == ""), "unknown").otherwise(code)
    return j.groupBy("event_date", code.alias("country_code")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("customer_id").alias("customers")
    )


def category_revenue_daily(flat: DataFrame, products: DataFrame) -> DataFrame:
    """Per event day and catalog category: purchases, list-price revenue, unknown products."""
    f = flat.where(F.col("event_date").isNotNull() & F.col("product").isNotNull() & _is(PURCHASE))
    f = f.select("event_date", "product")
    cat = products.select(F.col("product_id").alias("_pid"), "category", "price_cents")
    j = f.join(cat, f["product"] == cat["_pid"], "left")
    return j.groupBy("event_date", "category").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum("price_cents"), F.lit(0)).cast("bigint").alias("revenue_cents"),
        F.count_if(F.col("_pid").isNull()).alias("unknown_products"),
    )


# User-agent classes: self-declared automation first, then the shop's own apps, then browsers.
BOT_AGENT_PATTERN = "(?i)(bot|crawler|spider|monitor|scraper|curl|wget|python-requests|headless)"
APP_AGENT_PATTERN = "(?i)^shopapp-"
BROWSER_AGENT_PATTERN = "^Mozilla/"


def agent_class(ua: Column) -> Column:
    return (
        F.when(ua.isNull() | (trim_space(ua) == ""), "unknown")
        .when(ua.rlike(BOT_AGENT_PATTERN), "bot")
        .when(ua.rlike(APP_AGENT_PATTERN), "app")
        .when(ua.rlike(BROWSER_AGENT_PATTERN), "browser")
        .otherwise("other")
    )


def bot_traffic_daily(flat: DataFrame) -> DataFrame:
    """Per event day and user-agent class (bot, app, browser, other, unknown): events,
    distinct known customers and the class's share of the day's events."""
    f = flat.where(F.col("event_date").isNotNull()).select("event_date", agent_class(F.col("user_agent")).alias("agent_class"),
                                                          "customer_id")
    agg = f.groupBy("event_date", "agent_class").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("customer_id").alias("customers"))
    # At most five classes per day, so a window per day is bounded.
    day = Window.partitionBy("event_date")
    return agg.withColumn("share", F.col("events") / F.sum("events").over(day))


def package_latency(flat: DataFrame) -> DataFrame:
    """Per package id: events, earliest event time, last broker arrival and the latency
    between them in seconds (null when no event of the package has a readable time)."""
    f = flat.where(F.col("package_id").isNotNull())
    agg = f.groupBy("package_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_time").alias("first_event_time"),
        F.max("broker_time").alias("last_arrival"),
    )
    latency = (F.unix_micros("last_arrival") - F.unix_micros("first_event_time")) / 1_000_000
    return agg.withColumn("latency_seconds", latency)
