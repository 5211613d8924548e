"""A stored daily summary that late events keep correcting.

Each load adds one version of the summary for every event date it has events for, and the customers that
are new on that date.  Nothing stored is rewritten, so dates without new events keep their files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlane.operators.ledger import Ledger
from eventlane.session import materialize
from eventlane.sources.topics import path_exists

VERSIONS = ("arrival_date date, new_events bigint, events bigint, customers bigint, purchases bigint, restated boolean, run string, "
            "event_date date")
CUSTOMERS = "customer_id bigint, run string, event_date date"


def _stored(spark: SparkSession, path: str, name: str, schema: str) -> DataFrame:
    """What finished loads have stored."""
    if not path_exists(spark, f"{path}/{name}"):
        return spark.createDataFrame([], schema)
    return Ledger(spark, f"{path}/ledger").of_runs(spark.read.schema(schema).parquet(f"{path}/{name}"))


def restatements(spark: SparkSession, path: str) -> DataFrame:
    """Every version of every date's summary: one row per load and event date."""
    return _stored(spark, path, "summary", VERSIONS).select(
        "arrival_date", "event_date", "new_events", "events", "customers", "purchases", "restated")


def current_summary(spark: SparkSession, path: str) -> DataFrame:
    """The summary as it stands: one row per event date."""
    last = F.max_by(F.struct("events", "customers", "purchases", "arrival_date"), "arrival_date").alias("last")
    return restatements(spark, path).groupBy("event_date").agg(last).select("event_date", "last.*")


def load_arrivals(flat: DataFrame, path: str) -> None:
    """Bring the summary at `path` up to date with all arrival dates (UTC) of `flat` that it has not loaded.

    Several dates at once give the same versions as one load after the other.  An arrival date is loaded once, so
    it should be complete; a load that was stopped counts as not begun.
    """
    spark, run = flat.sparkSession, uuid.uuid4().hex
    loaded = restatements(spark, path).select("arrival_date").distinct()
    rows = flat.where("event_date IS NOT NULL").select(
        F.to_date("broker_time").alias("arrival_date"), "event_date", "customer_id", (F.col("type") == "purchase").alias("bought"))
    rows = rows.join(F.broadcast(loaded), "arrival_date", "left_anti")  # one row per day
    per_date = materialize(rows.groupBy("event_date", "arrival_date", "customer_id").agg(
        F.count("*").alias("events"), F.count_if("bought").alias("purchases")), "arrivals")
    if per_date.isEmpty():
        return
    known = _stored(spark, path, "customers", CUSTOMERS).select("event_date", "customer_id")
    dates = F.broadcast(per_date.select("event_date").distinct())
    fresh = materialize(per_date.where("customer_id IS NOT NULL").groupBy("event_date", "customer_id").agg(
        F.min("arrival_date").alias("arrival_date")).join(known.join(dates, "event_date"), ["event_date", "customer_id"], "left_anti"), "customers")
    counts = per_date.groupBy("event_date", "arrival_date").agg(F.sum("events").alias("new_events"), F.sum("purchases").alias("new_purchases")) \
        .join(fresh.groupBy("event_date", "arrival_date").agg(F.count("*").alias("new_customers")), ["event_date", "arrival_date"], "left")
    before = current_summary(spark, path).drop("arrival_date")
    so_far = Window.partitionBy("event_date").orderBy("arrival_date").rowsBetween(Window.unboundedPreceding, 0)

    def total(new: str, old: str):
        return (F.sum(F.coalesce(new, F.lit(0))).over(so_far) + F.coalesce(old, F.lit(0))).alias(old)

    versions = counts.join(before, "event_date", "left").select(
        "arrival_date", "new_events", total("new_events", "events"), total("new_customers", "customers"), total("new_purchases", "purchases"),
        (F.col("events").isNotNull() | (F.count("*").over(so_far) > 1)).alias("restated"), F.lit(run).alias("run"), "event_date")
    fresh.select("customer_id", F.lit(run).alias("run"), "event_date").repartition("event_date", F.pmod(F.xxhash64("customer_id"), F.lit(8))) \
        .write.mode("append").partitionBy("event_date").parquet(f"{path}/customers")
    versions.repartition("event_date").write.mode("append").partitionBy("event_date").parquet(f"{path}/summary")
    Ledger(spark, f"{path}/ledger").note(run, "finished")
