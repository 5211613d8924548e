"""Order-dependent steps (numbering, previous row, running sums) that survive a hot key.

A window partitioned by a key sends all of that key's rows to one task; when
one landing file or one customer holds a third of the data, that task is the
whole job.  Instead, rows are sorted globally by (key, order).  The sort range-
partitions on the full sort key, so a hot key is cut into many partitions
("pieces") of bounded size.  Work inside a piece is a window over that piece.

What crosses a piece boundary is small: because the data is sorted by key,
only the first key of a piece can have rows in earlier pieces.  So the
carry-in for a piece (the previous row, the running sum so far) comes from a
table with one row per piece, which is bounded by the partition count and is
broadcast.  No table grows with the rows of a key.

The sort key must be a total order (break ties with unique columns), so that the
result does not depend on how the rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlane.session import materialize


def _names(cols) -> list[str]:
    if cols is None:
        return []
    return [cols] if isinstance(cols, str) else list(cols)


def ordered_pieces(df: DataFrame, keys, order) -> DataFrame:
    """Sort by keys+order and tag rows with `_rid` (increasing in sort order) and `_piece`.

    The tagged rows are written once and read back: rows and per-piece tables must agree on the
    piece numbers, and two evaluations of a sort need not cut the data at the same places.
    """
    keys, order = _names(keys), _names(order)
    s = df.orderBy(*[F.col(c).asc_nulls_first() for c in keys + order])
    s = s.withColumn("_rid", F.monotonically_increasing_id())
    return materialize(s.withColumn("_piece", F.shiftright("_rid", 33)), "ordered")


def ordered_scan(df: DataFrame, keys, order, previous=None, running=None, prev_prefix: str = "prev_",
                 run_prefix: str = "run_") -> DataFrame:
    """One sorted pass per key in `order`, adding:

    prev_<c>  for c in `previous`: c in the previous row of the same key (null for the first)
    run_<c>   for c in `running`: inclusive running sum of c within the key
    """
    keys, previous, running = _names(keys), _names(previous), _names(running)
    t = ordered_pieces(df, keys, order)
    key = F.struct(*[F.col(k) for k in keys])
    t = t.withColumn("_key", key)
    in_piece = Window.partitionBy("_piece").orderBy("_rid")
    in_piece_key = Window.partitionBy("_piece", "_key").orderBy("_rid").rowsBetween(Window.unboundedPreceding, 0)

    carried = F.struct(F.col("_key").alias("k"), *[F.col(c) for c in previous])
    if previous:
        t = t.withColumn("_lag", F.lag(carried).over(in_piece))
    for c in running:
        t = t.withColumn("_rs_" + c, F.sum(F.col(c)).over(in_piece_key))

    # One row per piece: first and last key, last row, sums of the last key's rows.
    per_piece_aggs = [
        F.min_by("_key", "_rid").alias("_first_key"),
        F.max_by("_key", "_rid").alias("_last_key"),
        F.max_by(carried, "_rid").alias("_last_row"),
    ]
    # The last row's in-piece running sum is the sum of the last key's rows in the piece.
    per_piece_aggs += [F.max_by("_rs_" + c, "_rid").alias("_ls_" + c) for c in running]
    pieces = t.groupBy("_piece").agg(*per_piece_aggs)
    if running:
        by_last_key = Window.partitionBy("_last_key").orderBy("_piece").rowsBetween(Window.unboundedPreceding, 0)
        for c in running:
            pieces = pieces.withColumn("_cum_" + c, F.sum(F.coalesce("_ls_" + c, F.lit(0))).over(by_last_key))
    ordered = Window.orderBy("_piece")
    prev_piece = F.lag(F.struct(*[c for c in pieces.columns if c != "_piece"])).over(ordered)
    pieces = pieces.withColumn("_pp", prev_piece)
    same = F.col("_pp._last_key").eqNullSafe(F.col("_first_key"))
    carry_cols = [F.col("_piece"), F.col("_first_key")]
    if previous:
        carry_cols.append(F.when(same, F.col("_pp._last_row")).alias("_carry_row"))
    for c in running:
        carry_cols.append(F.when(same, F.col("_pp._cum_" + c)).alias("_carry_" + c))
    carry = pieces.select(*carry_cols)
    # Bounded by the number of partitions, never by the rows of a key.
    t = t.join(F.broadcast(carry), "_piece", "left")
    first_key_rows = F.col("_key").eqNullSafe(F.col("_first_key"))
    if previous:
        prev = F.coalesce(F.col("_lag"), F.when(first_key_rows, F.col("_carry_row")))
        same_key = prev["k"].eqNullSafe(F.col("_key")) & prev.isNotNull()
        for c in previous:
            t = t.withColumn(prev_prefix + c, F.when(same_key, prev[c]))
    for c in running:
        base = F.when(first_key_rows, F.coalesce(F.col("_carry_" + c), F.lit(0))).otherwise(F.lit(0))
        t = t.withColumn(run_prefix + c, F.col("_rs_" + c) + base)
    drop = ["_rid", "_piece", "_key", "_lag", "_first_key", "_carry_row"]
    drop += ["_rs_" + c for c in running] + ["_carry_" + c for c in running]
    return t.drop(*[c for c in drop if c in t.columns])


def with_previous(df: DataFrame, keys, order, cols, prefix: str = "prev_") -> DataFrame:
    """Add `prefix + c` for each c in cols: its value in the previous row of the same key."""
    return ordered_scan(df, keys, order, previous=cols, prev_prefix=prefix)


def _carry_previous(t: DataFrame, previous: list[str], prev_prefix: str) -> DataFrame:
    """Resolve prev_<c> on a tagged, piece-sorted frame (see ordered_scan)."""
    in_piece = Window.partitionBy("_piece").orderBy("_rid")
    carried = F.struct(F.col("_key").alias("k"), *[F.col(c) for c in previous])
    t = t.withColumn("_lag", F.lag(carried).over(in_piece))
    pieces = t.groupBy("_piece").agg(
        F.min_by("_key", "_rid").alias("_first_key"), F.max_by(carried, "_rid").alias("_last_row"))
    pieces = pieces.withColumn("_pp", F.lag("_last_row").over(Window.orderBy("_piece")))
    carry = pieces.select(
        "_piece", "_first_key",
        F.when(F.col("_pp.k").eqNullSafe(F.col("_first_key")), F.col("_pp")).alias("_carry_row"))
    t = t.join(F.broadcast(carry), "_piece", "left")
    first_rows = F.col("_key").eqNullSafe(F.col("_first_key"))
    prev = F.coalesce(F.col("_lag"), F.when(first_rows, F.col("_carry_row")))
    same_key = prev["k"].eqNullSafe(F.col("_key")) & prev.isNotNull()
    for c in previous:
        t = t.withColumn(prev_prefix + c, F.when(same_key, prev[c]))
    return t.drop("_lag", "_first_key", "_carry_row")


def ordered_segments(df: DataFrame, keys, order, previous, starts, name: str = "segment_no",
                     prev_prefix: str = "prev_") -> DataFrame:
    """One sorted pass that cuts each key's rows into segments.

    Adds prev_<c> for c in `previous`, and `name`: the 1-based number of the
    segment a row belongs to within its key, where `starts(prev_cols)` (a
    function returning a boolean Column over the frame with prev_<c>) marks
    the rows that open a segment.  Both carries across partition boundaries
    use one-row-per-partition tables, as in ordered_scan.
    """
    keys, previous = _names(keys), _names(previous)
    t = ordered_pieces(df, keys, order).withColumn("_key", F.struct(*[F.col(k) for k in keys]))
    t = _carry_previous(t, previous, prev_prefix)
    t = t.withColumn("_start", F.when(starts(t), 1).otherwise(0).cast("bigint"))
    # Running count of starts per key inside a piece, with the same window
    # (and so the same sort) as the previous-row step: the running count over
    # the whole piece minus its value just before the key's run began.
    in_piece = Window.partitionBy("_piece").orderBy("_rid")
    upto = in_piece.rowsBetween(Window.unboundedPreceding, 0)
    run_sum = F.sum("_start").over(upto)
    t = t.withColumn("_R", run_sum)
    first_of_run = ~F.coalesce(F.lag("_key").over(in_piece).eqNullSafe(F.col("_key")), F.lit(False))
    t = t.withColumn("_B", F.last(F.when(first_of_run, F.col("_R") - F.col("_start")), ignorenulls=True).over(upto))
    t = t.withColumn("_rs", F.col("_R") - F.col("_B"))
    pieces = t.groupBy("_piece").agg(
        F.min_by("_key", "_rid").alias("_first_key"),
        F.max_by("_key", "_rid").alias("_last_key"),
        F.max_by("_rs", "_rid").alias("_ls"),
    )
    by_last_key = Window.partitionBy("_last_key").orderBy("_piece").rowsBetween(Window.unboundedPreceding, 0)
    pieces = pieces.withColumn("_cum", F.sum("_ls").over(by_last_key))
    pieces = pieces.withColumn("_pp", F.lag(F.struct("_last_key", "_cum")).over(Window.orderBy("_piece")))
    carry = pieces.select(
        "_piece", "_first_key",
        F.when(F.col("_pp._last_key").eqNullSafe(F.col("_first_key")), F.col("_pp._cum")).alias("_carry"))
    t = t.join(F.broadcast(carry), "_piece", "left")
    base = F.when(F.col("_key").eqNullSafe(F.col("_first_key")), F.coalesce("_carry", F.lit(0))).otherwise(0)
    t = t.withColumn(name, F.col("_rs") + base)
    return t.drop("_rid", "_piece", "_key", "_start", "_rs", "_R", "_B", "_first_key", "_carry")


def carry_last(df: DataFrame, keys, order, value: str, name: str) -> DataFrame:
    """Add `name`: the last non-null `value` of the same key up to and including each row, in `order`."""
    t = ordered_pieces(df, keys, order).withColumn("_key", F.struct(*[F.col(k) for k in _names(keys)]))
    upto = Window.partitionBy("_piece", "_key").orderBy("_rid").rowsBetween(Window.unboundedPreceding, 0)
    t = t.withColumn("_own", F.last(value, ignorenulls=True).over(upto))
    pieces = t.groupBy("_piece").agg(F.min_by("_key", "_rid").alias("_first_key"), F.max_by("_key", "_rid").alias("_last_key"),
                                     F.max_by("_own", "_rid").alias("_last"))
    # A key may span pieces in which it has no value at all.
    by_key = Window.partitionBy("_last_key").orderBy("_piece").rowsBetween(Window.unboundedPreceding, 0)
    pieces = pieces.withColumn("_last", F.last("_last", ignorenulls=True).over(by_key))
    pieces = pieces.withColumn("_pp", F.lag(F.struct("_last_key", "_last")).over(Window.orderBy("_piece")))
    carry = pieces.select("_piece", "_first_key", F.when(F.col("_pp._last_key").eqNullSafe(F.col("_first_key")), F.col("_pp._last")).alias("_carry"))
    t = t.join(F.broadcast(carry), "_piece", "left")
    found = F.coalesce("_own", F.when(F.col("_key").eqNullSafe(F.col("_first_key")), F.col("_carry")))
    return t.withColumn(name, found).drop("_rid", "_piece", "_key", "_own", "_first_key", "_carry")
