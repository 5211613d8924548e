"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def chance(*key: str) -> Column:
    """A number in [0, 1) that depends on the key alone."""
    return F.pmod(F.xxhash64(*key, F.lit(3)), F.lit(1 << 40)) / float(1 << 40)


def bounded_sample(rows: DataFrame, most: int, *key: str) -> DataFrame:
    """All rows, or if there are more than `most`, about nine tenths of `most`, chosen by a hash of the key."""
    n = rows.count()
    return rows if n <= most else rows.where(chance(*key) < 0.9 * most / n).limit(most)
