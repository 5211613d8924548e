"""Accounts as they were at any time, and reports that need that.

The change feed says what an account became; a version says how long it stayed so.  An account's changes
are put in order by one sorted pass that cuts busy accounts into pieces (see sequence.py), so neither a very
long history nor a very busy customer fills one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlane.functions.json import trim_space
from eventlane.operators.sequence import carry_last, ordered_segments

PLACE = ["topic", "partition", "offset"]


def account_history(changes: DataFrame) -> DataFrame:
    """The versions of every account: the spans in which it was open with one country and segment.

    Changes may come late and more than once.  Of several at one instant the last by change_id counts.
    valid_to is null while a version holds.  Changes without a customer or a time are left out.
    """
    last = F.max(F.struct("change_id", "change", "country", "segment")).alias("last")
    moments = changes.where("customer_id IS NOT NULL AND changed_at IS NOT NULL").groupBy("customer_id", "changed_at").agg(last)
    is_open = ~F.coalesce(F.col("last.change") == "closed", F.lit(False))
    moments = moments.select("customer_id", "changed_at", F.struct(
        is_open.alias("open"), F.when(is_open, F.col("last.country")).alias("country"),
        F.when(is_open, F.col("last.segment")).alias("segment")).alias("state"))

    differs = ~F.col("state").eqNullSafe(F.col("prev_state"))
    begins = F.col("state.open") & differs
    ends = F.coalesce(F.col("prev_state.open"), F.lit(False)) & differs
    rows = ordered_segments(moments, "customer_id", "changed_at", "state", lambda _: begins, "version_no")

    def mark(version: Column, start: Column, end: Column, state: Column) -> Column:
        return F.struct(version.cast("int").alias("version_no"), start.alias("valid_from"), end.alias("valid_to"), state.alias("state"))

    # A change can begin one version and end the one before it.  Each version so gets one or two marks.
    at, none, number = F.col("changed_at"), F.lit(None), F.col("version_no")
    marks = F.array_compact(F.array(
        F.when(begins, mark(number, at, none.cast("timestamp"), F.col("state"))),
        F.when(ends, mark(number - begins.cast("int"), none.cast("timestamp"), at, F.when(F.lit(False), F.col("state"))))))
    return rows.select("customer_id", F.inline(marks)).groupBy("customer_id", "version_no").agg(
        F.max("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"), F.max("state").alias("state")
    ).select("customer_id", "version_no", "valid_from", "valid_to", "state.country", "state.segment")


def with_country_at(events: DataFrame, history: DataFrame) -> DataFrame:
    """Add country_code: the country of the customer's account when the event happened, upper-case and trimmed.

    It is 'unknown' where no version held then, or its country is null or blank.  The versions' starts and ends
    are sorted among the events, and the last one is carried along, so no event is paired with every version.
    """
    # At one instant an end comes before a start, and both before events.
    start = history.select("customer_id", F.col("valid_from").alias("event_time"), F.lit(1).alias("_rank"), F.struct("country").alias("_country"))
    end = history.where("valid_to IS NOT NULL").select(
        "customer_id", F.col("valid_to").alias("event_time"), F.lit(0).alias("_rank"),
        F.struct(F.lit(None).cast("string").alias("country")).alias("_country"))
    rows = events.withColumn("_rank", F.lit(2)).unionByName(start.unionByName(end), allowMissingColumns=True)
    found = carry_last(rows, "customer_id", ["event_time", "_rank", *PLACE], "_country", "_held").where("_rank = 2")
    code = F.upper(trim_space(F.col("_held.country")))
    known = F.col("customer_id").isNotNull() & (code != "")
    return found.select(*events.columns, F.when(known, code).otherwise("unknown").alias("country_code"))


def sales_cube(flat: DataFrame, first_copies: DataFrame, products: DataFrame, history: DataFrame) -> DataFrame:
    """Purchases, buyers and list-price revenue per day, country at the time and category, with every subtotal.

    `first_copies` names the records (partition, offset) that are not repeats.  A column that is summed over is
    null; as a category can itself be null, all_categories tells the two apart.
    """
    bought = flat.where("type = 'purchase' AND event_time IS NOT NULL").select(*PLACE, "customer_id", "event_time", "event_date", "product")
    bought = with_country_at(bought.join(first_copies.select("partition", "offset"), ["partition", "offset"], "left_semi"), history)
    catalog = products.select(F.col("product_id").alias("product"), "category", "price_cents")
    # One row per buyer and cell before the eight groupings multiply the rows.
    cells = bought.join(catalog, "product", "left").groupBy("event_date", "country_code", "category", "customer_id").agg(
        F.count("*").alias("purchases"), F.sum(F.coalesce("price_cents", F.lit(0))).alias("revenue_cents"))
    return cells.cube("event_date", "country_code", "category").agg(
        (F.grouping("category") == 1).alias("all_categories"), F.sum("purchases").alias("purchases"),
        F.count_distinct("customer_id").alias("customers"), F.sum("revenue_cents").alias("revenue_cents"))


def retention_cohorts(flat: DataFrame) -> DataFrame:
    """Of the customers first seen on each day, how many are active on each later day.

    The windows run over one row per customer and day, and per cohort and day: no longer than the calendar.
    """
    days = flat.where("customer_id IS NOT NULL AND event_date IS NOT NULL").select("customer_id", "event_date").distinct()
    days = days.withColumn("cohort_date", F.min("event_date").over(Window.partitionBy("customer_id")))
    active = days.groupBy("cohort_date", F.date_diff("event_date", "cohort_date").alias("day_no")).agg(F.count("*").alias("active_customers"))
    # All customers of a cohort are active on its first day.
    size = F.max(F.when(F.col("day_no") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_date"))
    return active.withColumn("cohort_size", size).withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
