"""Search terms: folding, exact top terms and a bounded-memory heavy-hitter pass.

A term is the query in Unicode NFC, lower-cased, trimmed, with internal runs of
white space made one space.  Spark has no Unicode normalization function, so
folding is a vectorized pandas UDF over Arrow batches: a small per-value helper
on the query column only; counting and ranking stay in Spark.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# Python workers receive this module's functions by value, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fold_one(q):
    if q is None:
        return None
    return " ".join(unicodedata.normalize("NFC", q).lower().split())


@F.pandas_udf(StringType())
def fold_term(queries: pd.Series) -> pd.Series:
    """NFC, lower case, trimmed, single spaces; None stays None."""
    return queries.map(_fold_one, na_action="ignore")


def search_terms(flat: DataFrame) -> DataFrame:
    """Non-empty folded terms with the searching customer: term, customer_id."""
    f = flat.where(F.col("query").isNotNull()).select("query", "customer_id")
    t = f.select(fold_term("query").alias("term"), "customer_id")
    return t.where(F.col("term") != "")


def top_search_terms(flat: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent terms: rank, term, searches, distinct known users."""
    t = search_terms(flat)
    counts = t.groupBy("term").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("customer_id").alias("users")
    )
    # Spark compares strings by UTF-8 bytes, which is code point order.
    w = Window.orderBy(F.desc("searches"), F.asc("term"))
    top = counts.orderBy(F.desc("searches"), F.asc("term")).limit(k)
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "term", "searches", "users")


HEAVY_SCHEMA = StructType([StructField("term", StringType()), StructField("count", LongType())])


def _misra_gries(capacity: int):
    """Per-partition Misra-Gries summary with at most `capacity` counters."""

    def run(batches):
        counters: dict[str, int] = {}
        for pdf in batches:
            for term in pdf["term"]:
                if term in counters:
                    counters[term] += 1
                elif len(counters) < capacity:
                    counters[term] = 1
                else:
                    dead = []
                    for key in counters:
                        counters[key] -= 1
                        if counters[key] == 0:
                            dead.append(key)
                    for key in dead:
                        del counters[key]
        if counters:
            yield pd.DataFrame({"term": list(counters), "count": list(counters.values())})

    return run


def approx_top_search_terms(flat: DataFrame, support: float = 0.01, error: float = 0.0025) -> DataFrame:
    """Frequent terms and approximate counts from mergeable Misra-Gries summaries.

    Each task keeps at most k = ceil(1/error) counters over its rows, so its
    memory is fixed by `error`, not by the data.  A task's summary undercounts a
    term by at most (its rows)/(k+1); adding the summaries of all tasks (a
    grouped sum, distributed like any aggregation) undercounts by at most
    N/(k+1) <= error * N.  Terms whose estimate reaches (support - error) * N
    are reported: every term with support * N searches is found, and none with
    fewer than (support - error) * N.
    """
    import math

    capacity = int(math.ceil(1.0 / error))
    terms = search_terms(flat).select("term")
    summaries = terms.mapInPandas(_misra_gries(capacity), HEAVY_SCHEMA)
    merged = summaries.groupBy("term").agg(F.sum("count").cast("double").alias("est_searches"))
    total = terms.count()
    return merged.where(F.col("est_searches") >= (support - error) * total)
