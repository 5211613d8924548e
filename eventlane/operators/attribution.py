"""What came before a purchase and after a search: joins by time without pairing rows.

A customer's events are sorted once, and the last value of interest is carried along.  Each row so finds
its one partner, whatever number of events a customer has (see sequence.py).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlane.operators.analytics import referrer_class, referrer_host
from eventlane.operators.search import fold_term
from eventlane.operators.sequence import carry_last

PLACE = ["topic", "partition", "offset"]
CLICK_WINDOW_SECONDS = 24 * 3600


def purchase_attribution(flat: DataFrame) -> DataFrame:
    """Each known customer's purchases with the outside site that last sent them: source_host, touch_time.

    The purchase's own referrer counts.  Both are null if no outside site ever sent the customer before.
    """
    touch = F.when(referrer_class(F.col("referrer")) == "external",
                   F.struct(referrer_host(F.col("referrer")).alias("host"), F.col("event_time").alias("time")))
    bought = F.coalesce(F.col("type") == "purchase", F.lit(False))
    rows = flat.where("customer_id IS NOT NULL AND event_time IS NOT NULL") \
        .select("customer_id", "event_time", *PLACE, bought.alias("bought"), touch.alias("touch")).where("bought OR touch IS NOT NULL")
    found = carry_last(rows, "customer_id", ["event_time", *PLACE], "touch", "last_touch").where("bought")
    return found.select(*PLACE, "customer_id", F.col("event_time").alias("purchase_time"),
                        F.col("last_touch.host").alias("source_host"), F.col("last_touch.time").alias("touch_time"))


def search_click_through(flat: DataFrame, within_seconds: int = CLICK_WINDOW_SECONDS) -> DataFrame:
    """Per search term: products shown, how many the same customer then clicked, and their mean position.

    A click counts from the moment the product was shown until `within_seconds` later.  From the last event back to
    the first, the latest click carried along is the next one after each view.
    """
    at, click = F.unix_micros("event_time"), F.col("type") == "click"
    rows = flat.where("customer_id IS NOT NULL AND event_time IS NOT NULL AND product IS NOT NULL") \
        .where(click | ((F.col("type") == "view") & F.col("query").isNotNull())) \
        .select("customer_id", "product", (-at).alias("back"), F.when(click, 0).otherwise(1).alias("shown"), *PLACE,
                F.when(~click, F.col("query")).alias("query"), "position", F.when(click, at).alias("click"))
    shown = carry_last(rows, ["customer_id", "product"], ["back", "shown", *PLACE], "click", "next_click").where("shown = 1")
    clicked = F.coalesce(F.col("next_click") + F.col("back") <= within_seconds * 1_000_000, F.lit(False))
    sums = lambda *cols: [F.sum(c).alias(c) for c in cols]
    queries = shown.groupBy("query").agg(
        F.count("*").alias("impressions"), F.count_if(clicked).alias("clicked"),
        F.coalesce(F.sum(F.when(clicked, F.col("position").cast("decimal(38,0)"))), F.lit(0)).alias("positions"),
        F.count(F.when(clicked, F.col("position"))).alias("placed"))
    terms = queries.withColumn("term", fold_term("query")).where("term <> ''").groupBy("term").agg(
        *sums("impressions", "clicked", "positions", "placed"))
    return terms.select("term", "impressions", "clicked", (F.col("clicked") / F.col("impressions")).alias("click_rate"),
                        F.when(F.col("placed") > 0, F.col("positions").cast("double") / F.col("placed")).alias("avg_clicked_position"))
