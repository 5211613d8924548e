"""Graph jobs on DataFrames: identity stitching and product co-view PageRank.

Both iterate joins and aggregations until a fixed point.  Each round is a
distributed step; the driver only reads one number per round (how much
changed) to decide whether to stop.  Lineage is cut every few rounds with a
reliable checkpoint in the session's checkpoint folder, so a lost executor
recomputes from the last checkpoint instead of from round one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlane.functions.json import trim_space
from eventlane.operators.components import connected_components
from eventlane.operators.sequence import with_previous
from eventlane.session import checkpoint_root, materialize

CHECKPOINT_EVERY = 4


def _cut(df: DataFrame, round_no: int) -> DataFrame:
    if round_no % CHECKPOINT_EVERY == 0:
        checkpoint_root(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


def identity_stitching(flat: DataFrame) -> DataFrame:
    """Link customers sharing a device (same ip and user agent) into identities.

    Each customer is linked with the smallest customer of each of its devices;
    the connected components of these links are the identities, through any
    number of links.  Edges are de-duplicated first, so a busy device or
    customer weighs one row per distinct partner.
    """
    f = flat.where(
        F.col("customer_id").isNotNull()
        & F.col("ip").isNotNull() & (trim_space("ip") != "")
        & F.col("user_agent").isNotNull() & (trim_space("user_agent") != "")
    )
    # A device is the exact (ip, user agent) pair; a 96-bit hash of it keeps the
    # joins narrow and, unlike a generated row id, is the same on every retry.
    device = F.struct(F.xxhash64("ip", "user_agent").alias("h1"), F.hash("ip", "user_agent").alias("h2"))
    edges = f.select("customer_id", device.alias("device")).dropDuplicates(["customer_id", "device"])
    edges = materialize(edges, "devices")
    lowest = edges.groupBy("device").agg(F.min("customer_id").alias("low"))
    linked = connected_components(edges.join(lowest, "device").select("customer_id", "low"), "customer_id", "low")
    labels = edges.select("customer_id").distinct().join(
        linked.withColumnRenamed("node", "customer_id"), "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("label"))
    cust = labels.groupBy("label").agg(F.count(F.lit(1)).alias("identity_customers"))
    devs = edges.join(labels, "customer_id").groupBy("label").agg(
        F.count_distinct("device").alias("identity_devices")
    )
    out = labels.join(cust, "label").join(devs, "label")
    return out.select(
        "customer_id", F.col("label").alias("identity_id"), "identity_customers", "identity_devices"
    )


COVIEW_GAP_SECONDS = 30 * 60


def coview_edges(flat: DataFrame, gap_seconds: int = COVIEW_GAP_SECONDS) -> DataFrame:
    """Weighted edges a -> b: a customer's consecutive product events, b within the gap of a."""
    f = flat.where(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull() & F.col("product").isNotNull())
    f = f.select("customer_id", "event_time", "topic", "partition", "offset", "product")
    p = with_previous(f, "customer_id", ["event_time", "topic", "partition", "offset"], ["product", "event_time"])
    gap = F.col("event_time").cast("double") - F.col("prev_event_time").cast("double")
    pairs = p.where(F.col("prev_product").isNotNull() & (F.col("prev_product") != F.col("product")) & (gap <= gap_seconds))
    return pairs.groupBy(F.col("prev_product").alias("src"), F.col("product").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight")
    )


def product_coview_rank(flat: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                        max_rounds: int = 300) -> DataFrame:
    """Weighted PageRank over the co-view graph: product, rank, in_weight, out_weight.

    rank(v) = (1-d)/N + d * (sum over u->v of rank(u) w(u,v)/out(u) + dangling mass / N).
    Power iteration until the L1 change of a step is below `tol`.  Each round
    is one job: the new ranks are cached while one small aggregate gives both
    the change and the next dangling mass; every few rounds they are
    checkpointed to the shared folder, which bounds lineage and plan size.
    """
    edges = _cut(coview_edges(flat), 0)
    out_w = edges.groupBy(F.col("src").alias("product")).agg(F.sum("weight").alias("out_weight"))
    in_w = edges.groupBy(F.col("dst").alias("product")).agg(F.sum("weight").alias("in_weight"))
    nodes = edges.select(F.col("src").alias("product")).union(edges.select(F.col("dst").alias("product"))).distinct()
    nodes = nodes.join(out_w, "product", "left").join(in_w, "product", "left").select(
        "product",
        F.coalesce("in_weight", F.lit(0)).cast("bigint").alias("in_weight"),
        F.coalesce("out_weight", F.lit(0)).cast("bigint").alias("out_weight"),
    )
    nodes = _cut(nodes, 0)
    n = nodes.count()
    if n == 0:
        return nodes.select("product", F.lit(None).cast("double").alias("rank"), "in_weight", "out_weight")
    share = edges.join(out_w.withColumnRenamed("product", "src"), "src").select(
        "src", "dst", (F.col("weight") / F.col("out_weight")).alias("share")
    )
    share = _cut(share, 0)
    base_nodes = nodes.select("product", (F.col("out_weight") == 0).alias("dangling"))
    ranks = _cut(base_nodes.withColumn("rank", F.lit(1.0 / n)), 0)
    dangling = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    cached = None
    for round_no in range(1, max_rounds + 1):
        flow = share.join(ranks.select(F.col("product").alias("src"), "rank"), "src").groupBy(
            F.col("dst").alias("product")).agg(F.sum(F.col("rank") * F.col("share")).alias("_in"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.select("product", "dangling", F.col("rank").alias("_old")).join(flow, "product", "left") \
            .select("product", "dangling", (F.lit(base) + damping * F.coalesce("_in", F.lit(0.0))).alias("rank"), "_old")
        new = _cut(new, round_no) if round_no % CHECKPOINT_EVERY == 0 else new.cache()
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
                        F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("dangling")).first()
        if cached is not None:
            cached.unpersist()
        cached = new if round_no % CHECKPOINT_EVERY else None
        ranks = new.drop("_old")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] is not None and stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"ranks still changed by {stats['delta']} after {max_rounds} rounds")
    return nodes.join(ranks.select("product", "rank"), "product").select("product", "rank", "in_weight", "out_weight")
