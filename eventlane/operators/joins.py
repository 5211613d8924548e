"""Joins that move few rows: frequent keys stay in place, and rows without a partner are dropped early."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 1 << 16


def join_totals(rows: DataFrame, totals: DataFrame, key: str, n: str = "n") -> DataFrame:
    """Inner join of `rows` with `totals`, which has one row per key and its number `n` of rows.

    At most HOT_KEYS keys can hold more than a HOT_KEYS-th of all rows each.  These are broadcast, so
    their rows stay where they are.  None of the others can fill a task; they are joined by shuffle.
    """
    total = totals.agg(F.sum(n)).first()[0] or 0
    hot = F.col(n) * HOT_KEYS > total
    common = F.broadcast(totals.where(hot))
    rare = rows.join(common.select(key), key, "left_anti").join(totals.where(~hot), key)
    return rows.join(common, key).unionByName(rare)


WORDS = 1 << 19


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(absent, possible): rows whose `key` is surely not in `keys`, and all others, of which a few are not in it either.

    `keys` is summed up in a bit table of at most WORDS rows, which is broadcast.  So a join that needs few of
    the rows only has to shuffle `possible`.  Rows with a null key are `possible`.
    """
    code = F.xxhash64(key)
    word, bit = F.shiftrightunsigned(code, 64 - WORDS.bit_length() + 1), F.expr(f"shiftleft(1L, cast(xxhash64({key}) & 63 as int))")
    table = keys.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    marked = rows.withColumn("_word", word).join(F.broadcast(table), "_word", "left")
    found = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False)) | F.col(key).isNull()
    return tuple(marked.where(x).select(rows.columns) for x in (~found, found))


def without_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose `key` is not in `keys`; rows with a null key stay."""
    absent, possible = split_by_keys(rows, keys, key)
    return absent.unionByName(possible.join(keys.select(key).distinct(), key, "left_anti").select(rows.columns))
