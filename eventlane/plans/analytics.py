"""Analytics jobs over the raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.operators import analytics as A
from eventlane.operators import attribution as T
from eventlane.operators import graph as G
from eventlane.operators import history as H
from eventlane.operators import restated as R
from eventlane.operators import search as S
from eventlane.operators import sessions as SS
from eventlane.operators import similar as SP
from eventlane.operators.propensity import purchase_propensity as _propensity
from eventlane.operators.topics import dedupe_raw_events
from eventlane.plans.common import raw_events, records
from eventlane.session import scratch_path
from eventlane.sources.tables import read_table


def unique_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct known customers per event day."""
    return A.unique_users_daily(raw_events(spark, data_dir))


def approx_unique_users_daily(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct known customers per event day (fixed memory per group)."""
    f = raw_events(spark, data_dir).where(F.col("event_date").isNotNull())
    return f.groupBy("event_date").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_users"))


def approx_distinct_ips_daily(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct client addresses per event day."""
    f = raw_events(spark, data_dir).where(F.col("event_date").isNotNull() & F.col("ip").isNotNull())
    return f.groupBy("event_date").agg(F.approx_count_distinct("ip", rsd).cast("double").alias("approx_ips"))


def hourly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct known customers and events per UTC hour of event time."""
    return A.hourly_active_users(raw_events(spark, data_dir))


def business_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: views, clicks, purchases, searches, anonymous and all events."""
    return A.business_metrics(raw_events(spark, data_dir))


def conversion_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: customers active, viewing, clicking, buying."""
    return A.conversion_funnel_daily(raw_events(spark, data_dir))


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known customer: activity span, events, active days, purchases."""
    return A.customer_activity(raw_events(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: late events and the worst delay."""
    return A.late_event_report(raw_events(spark, data_dir))


def package_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per package id: records, distinct events, repeats, partitions, arrival span."""
    return A.package_integrity(records(spark, data_dir))


def referrer_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: events by referrer class and external host."""
    return A.referrer_sources(raw_events(spark, data_dir))


def top_products_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: the ten most viewed products."""
    return A.top_products_daily(raw_events(spark, data_dir))


def top_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: the five busiest user agents and their share."""
    return A.top_user_agents(raw_events(spark, data_dir))


def shared_ip_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses used by two or more known customers."""
    return A.shared_ip_addresses(raw_events(spark, data_dir))


def lookup_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw event with its account's country and segment."""
    return A.lookup_customers(raw_events(spark, data_dir), read_table(spark, data_dir, "accounts"))


def lookup_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw event naming a product, with catalog attributes."""
    return A.lookup_products(raw_events(spark, data_dir), read_table(spark, data_dir, "products"))


def country_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day and account country: events and customers."""
    return A.country_daily_activity(raw_events(spark, data_dir), read_table(spark, data_dir, "accounts"))


def category_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day and category: purchases and list-price revenue."""
    return A.category_revenue_daily(raw_events(spark, data_dir), read_table(spark, data_dir, "products"))


def top_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent folded search terms."""
    return S.top_search_terms(raw_events(spark, data_dir))


def approx_top_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent search terms from bounded-memory summaries."""
    return S.approx_top_search_terms(raw_events(spark, data_dir))


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per known customer, split by 30 idle minutes."""
    return SS.sessionize(raw_events(spark, data_dir))


def session_metrics_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session date: sessions, mean length and events, bounces, purchases."""
    return SS.session_metrics_daily(raw_events(spark, data_dir))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session date: approximate duration quantiles."""
    return SS.approx_session_quantiles(raw_events(spark, data_dir))


def sliding_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per type in one-hour windows sliding every 15 minutes."""
    f = raw_events(spark, data_dir).where(F.col("event_time").isNotNull())
    agg = f.groupBy(F.window("event_time", "1 hour", "15 minutes").alias("w"), "type").agg(
        F.count(F.lit(1)).alias("events"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "type", "events")


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers linked through shared devices into identities."""
    return G.identity_stitching(raw_events(spark, data_dir))


def product_coview_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of products over consecutive views."""
    return G.product_coview_rank(raw_events(spark, data_dir))


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: the modelled chance of a purchase from its first events."""
    return _propensity(raw_events(spark, data_dir))


def bot_traffic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: events and customers by user-agent class, to separate automated traffic."""
    return A.bot_traffic_daily(raw_events(spark, data_dir))


def package_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per package id: time from its earliest event to its last arrival on the raw topic."""
    return A.package_latency(raw_events(spark, data_dir))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase of a known customer: the outside site that last sent them, and when."""
    return T.purchase_attribution(raw_events(spark, data_dir))


def search_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search term: products shown, those then clicked within a day, and their mean position."""
    return T.search_click_through(raw_events(spark, data_dir))


def restated_daily_metrics(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Bring the daily summary at `path` up to date; returns all its versions, one per arrival date and event date."""
    path = path or scratch_path(spark, "daily_summary")
    R.load_arrivals(raw_events(spark, data_dir), path)
    return R.restatements(spark, path)


def session_funnel_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session date: how common each sequence of event types is, up to the first purchase."""
    return SS.session_funnel_paths(raw_events(spark, data_dir))


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the ten products most alike by shared customers."""
    return SP.similar_products(raw_events(spark, data_dir))


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's country and segment over time, while it was open."""
    return H.account_history(read_table(spark, data_dir, "account_changes"))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, buyers and revenue by day, country at the time and category, with every subtotal."""
    return H.sales_cube(raw_events(spark, data_dir), dedupe_raw_events(records(spark, data_dir)),
                        read_table(spark, data_dir, "products"), account_history(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the customers first seen on each day, how many come back on each later day."""
    return H.retention_cohorts(raw_events(spark, data_dir))
