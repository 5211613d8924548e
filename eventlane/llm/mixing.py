"""Mix sources to target weights by weighted fair queueing, in DataFrame operations only.

Each source's documents are put in a shuffled order.  A document's virtual finish time is the
words its source has sent up to and including it, divided by the source's target.  Taking documents
in order of finish time serves every source in proportion to its target at any moment, and the mix
ends where it reaches the total budget.  A source with a target above its size is read again, up to
a set number of times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlane.session import materialize, settle

WORD = r"[^\x20\x09-\x0D]+"
# Slices of a source's shuffled order, and of finish time; both keep every group small.
ORDER_SLICES = 4096
TIME_STEPS, TIME_PARTS = 1024, 65536


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), passes: int = 3) -> DataFrame:
    """Targets of each source: source, source_size, target.  sizes: source, size.

    Sources in code point order, null last, weigh `weights`, repeating.  The targets share the sum
    of all sizes by weight; one that would exceed `passes` times its source stops there, and the
    others share the excess.  Works on one row per source.
    """
    every = Window.orderBy(F.col("source").isNull(), "source")
    rank = (F.row_number().over(every) - 1) % len(weights) + 1
    s = sizes.groupBy("source").agg(F.sum("size").alias("source_size")) \
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), rank)) \
        .withColumn("cap", F.col("source_size") * F.lit(float(passes)))
    # Sources stop at their cap in order of cap / weight; `level` is the budget per weight left before each.
    queue = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    every = Window.partitionBy()
    level = (F.sum("source_size").over(every) - F.sum("cap").over(queue.rowsBetween(Window.unboundedPreceding, 0))
             + F.col("cap")) / F.sum("weight").over(queue.rowsBetween(0, Window.unboundedFollowing))
    s = s.withColumn("level", level).withColumn("full", F.col("cap") <= F.col("level") * F.col("weight"))
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(every)
    return s.select("source", "source_size",
                    F.when(F.col("full"), F.col("cap")).otherwise(F.least("cap", level * F.col("weight"))).alias("target"))


def _size() -> Column:
    """The number of words of the whole text."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def _spot(seed: int) -> Column:
    """A document's place in the shuffled order of its source."""
    return F.xxhash64("doc_id", F.lit(seed))


def _slice(spot: Column) -> Column:
    return F.pmod(spot, F.lit(ORDER_SLICES))


def _cut(totals: DataFrame, budget: int) -> tuple[int, int]:
    """The first step whose words no longer fit, and what is left of the budget there."""
    for step, words in totals.orderBy("step").collect():
        if words > budget:
            return step, budget
        budget -= words
    return 1 << 62, budget


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), passes: int = 3, seed: int = 7) -> DataFrame:
    """How often the mix takes each document: doc_id, size, source_size, target, taken, source, copies.

    Size is the number of words of the whole text (null or empty: 0, and such a document is not
    taken).  taken = size * copies, copies from 0 to `passes`.  Order and ties follow a hash of
    doc_id and seed, so reruns agree; repeated rows count as documents of their own.
    """
    sized = materialize(docs.select("doc_id", "source", _size().alias("size"), _spot(seed).alias("spot")), "sizes")
    targets = materialize(source_targets(sized, weights, passes), "targets")
    budget = targets.agg(F.sum("source_size")).first()[0] or 0

    # Words sent before a slice come from one row per source and slice, those within it from the slice.
    sliced = sized.withColumn("slice", _slice(F.col("spot")))
    before = sliced.groupBy("source", "slice").agg(F.sum("size").alias("words")).withColumn("before", F.sum("words").over(
        Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)) - F.col("words"))
    within = Window.partitionBy("source", "slice").orderBy("spot", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    b, t = before.alias("b"), targets.alias("t")
    queued = sliced.withColumn("sent", F.sum("size").over(within)).alias("q") \
        .join(b, F.col("q.source").eqNullSafe(F.col("b.source")) & (F.col("q.slice") == F.col("b.slice"))) \
        .join(t, F.col("q.source").eqNullSafe(F.col("t.source"))) \
        .select("q.doc_id", "q.source", "q.size", "q.spot", "t.source_size", "t.target",
                (F.col("q.sent") + F.col("b.before")).alias("sent"))
    queued = materialize(queued, "queued")

    def clock(copy: Column) -> Column:
        # A millionth part, by hash, orders documents that would finish together.
        finish = (F.col("sent") + copy * F.col("source_size")) / F.col("target")
        return F.log2(1 + finish * (1 + F.pmod(F.col("spot"), F.lit(1 << 20)) / float(1 << 40))) * TIME_STEPS

    sent = queued.where("size > 0 AND target > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(passes - 1)))).select("size", clock(F.col("copy")).alias("at"))
    part = F.floor((F.col("at") - F.floor("at")) * TIME_PARTS)
    step, left = _cut(sent.groupBy(F.floor("at").alias("step")).agg(F.sum("size")), budget)
    piece, _ = _cut(sent.where(F.floor("at") == step).groupBy(part.alias("step")).agg(F.sum("size")), left)
    copies = F.lit(0)
    for k in range(passes):
        at = clock(F.lit(k))
        fits = (F.floor(at) < step) | ((F.floor(at) == step) & (F.floor((at - F.floor(at)) * TIME_PARTS) < piece))
        copies = copies + F.when((F.col("size") > 0) & (F.col("target") > 0) & fits, 1).otherwise(0)
    return queued.withColumn("copies", copies).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def take_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), passes: int = 3, seed: int = 7) -> DataFrame:
    """The documents that the mix takes, with their `size` in words and `copies`, the number of times they are taken.

    These two replace columns of the same name.  A source's documents are taken equally often up to some place
    in its order, and less often from there on.  So one row per source tells the copies of all its slices but
    the few in which they change; only documents of those are joined by doc_id, and all other texts stay where they are.
    """
    columns = docs.drop("size", "copies").columns
    mixed = settle(docs.sparkSession, "mixed", lambda: mix_sources(docs, weights, passes, seed).where("size > 0")
                   .select("doc_id", "source", "size", "copies"))
    at = _slice(_spot(seed))
    runs = mixed.groupBy("source", "copies").agg(F.min(at).alias("low"), F.max(at).alias("high")) \
        .groupBy(F.col("source").alias("_source")).agg(F.collect_list(F.struct("copies", "low", "high")).alias("_runs"))
    runs = materialize(runs, "runs")

    def placed(rows: DataFrame) -> DataFrame:
        here = F.filter("_runs", lambda run: at.between(run["low"], run["high"]))["copies"]
        return rows.join(runs, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_copies", here)

    # Rows without a doc_id count as one document, whatever their sources.
    alike = (F.size("_copies") == 1) & F.col("doc_id").isNotNull()
    rows = placed(docs.drop("size", "copies").where(F.col("text").rlike(WORD)))
    whole = rows.where(alike & (F.get("_copies", 0) > 0)).select(*columns, _size().alias("size"), F.get("_copies", 0).alias("copies"))
    taken = placed(mixed).where(~alike & (F.col("copies") > 0)).groupBy(F.col("doc_id").alias("_id")).agg(
        F.max("size").alias("size"), F.max("copies").alias("copies"))
    return whole.unionByName(rows.where(~alike).join(taken, F.col("doc_id").eqNullSafe(F.col("_id"))).select(*columns, "size", "copies"))
