"""Purchase propensity: score a session's chance of a purchase from its first events.

Sessions come from sessionize.  Each session is described by its first few
events (counts by type, searches, product views, how fast they came, time of
day); the label is whether the session holds a purchase.  A logistic
regression (Spark ML, trained on the executors) learns from sessions that
started before a cut-off date and scores every session; the later sessions
are the held-out set.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlane.operators.sessions import EVENT_ORDER, session_events
from eventlane.operators.sequence import ordered_scan

FIRST_EVENTS = 3
FEATURES = ["f_views", "f_clicks", "f_carts", "f_searches", "f_products", "f_events", "f_span", "f_hour"]


def session_features(flat: DataFrame, first_events: int = FIRST_EVENTS) -> DataFrame:
    """One row per session without a purchase in its first events: customer_id, session_no, session_start, features, label."""
    ev = session_events(flat).withColumn("_one", F.lit(1).cast("bigint"))
    ev = ordered_scan(ev, ["customer_id", "session_no"], EVENT_ORDER, running=["_one"]).withColumnRenamed(
        "run__one", "pos")
    early = F.col("pos") <= first_events
    t = F.col("type")
    agg = ev.groupBy("customer_id", "session_no").agg(
        F.min("event_time").alias("session_start"),
        F.max(F.coalesce(t == "purchase", F.lit(False))).cast("double").alias("label"),
        F.count_if(early & (t == "purchase")).alias("_bought"),
        F.count_if(early & (t == "view")).cast("double").alias("f_views"),
        F.count_if(early & (t == "click")).cast("double").alias("f_clicks"),
        F.count_if(early & (t == "add_to_cart")).cast("double").alias("f_carts"),
        F.count_if(early & F.col("product").isNotNull()).cast("double").alias("f_products"),
        F.count_if(early).cast("double").alias("f_events"),
        F.max(F.when(early, F.col("event_time").cast("double"))).alias("_last_early"),
    )
    searches = ev.where(early).groupBy("customer_id", "session_no").agg(
        F.count_if(F.col("type").isin("view", "search") & F.col("product").isNull()).cast("double").alias("f_searches"))
    # A purchase among the first events is known when the score is made, so such sessions are left out.
    agg = agg.where("_bought = 0")
    out = agg.join(searches, ["customer_id", "session_no"], "left")
    return out.select(
        "customer_id", "session_no", "session_start", "label",
        "f_views", "f_clicks", "f_carts", F.coalesce("f_searches", F.lit(0.0)).alias("f_searches"),
        "f_products", "f_events",
        (F.col("_last_early") - F.col("session_start").cast("double")).alias("f_span"),
        F.hour("session_start").cast("double").alias("f_hour"),
    )


def purchase_propensity(flat: DataFrame, train_fraction: float = 0.75) -> DataFrame:
    """Per session: customer_id, session_start, split, purchased, score (P(purchase))."""
    feats = session_features(flat).cache()
    cut = feats.select(F.col("session_start").cast("double").alias("t")).approxQuantile("t", [train_fraction], 0.001)
    if not cut:
        return feats.select("customer_id", "session_start", F.lit("score").alias("split"),
                            F.col("label").alias("purchased"), F.lit(None).cast("double").alias("score"))
    cutoff = cut[0]
    feats = feats.withColumn("split", F.when(F.col("session_start").cast("double") < cutoff, "train").otherwise("score"))
    train = feats.where(F.col("split") == "train")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(train)
    scored = model.transform(feats)
    score = vector_to_array("probability")[1]
    return scored.select(
        "customer_id", "session_start", "split",
        (F.col("label") > 0).alias("purchased"), score.alias("score"),
    )
