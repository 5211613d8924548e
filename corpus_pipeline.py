"""The corpus pipeline: from raw documents to the documents of a training mix.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with the columns of
docs; the last adds how often the mix takes each of them.  `run` writes every stage to the checkpoint
folder and reads it back for the next, so a lost executor repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.llm import boilerplate, decontamination, mixing, near_duplicates, quality
from eventlane.operators.joins import without_keys
from eventlane.session import configure, materialize, settle
from eventlane.sources.tables import table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the learned quality rules keep."""

    def rejected() -> DataFrame:
        counts = materialize(quality.text_counts(docs), "counts")
        judged = quality.judge_quality(counts, spark.read.parquet(table_path(data_dir, "labels")))
        return judged.where("NOT kept").select("doc_id")

    return without_keys(docs, settle(spark, "rejected", rejected), "doc_id")


def remove_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that many sources carry."""
    own = {c: f"_{c}" for c in ("n_lines", "n_removed") if c in docs.columns}
    cleaned = boilerplate.remove_boilerplate(docs.withColumnsRenamed(own)).drop("n_lines", "n_removed")
    return cleaned.withColumnsRenamed({v: k for k, v in own.items()}) \
        .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    copies = near_duplicates.near_duplicates(docs, 0.8).where("NOT kept").select("doc_id")
    return without_keys(docs, copies, "doc_id")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    leaks = settle(spark, "leaks", lambda: decontamination.leaked_documents(docs, items).select("doc_id"))
    return without_keys(docs, leaks, "doc_id")


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the mix, with their `size` in words and `copies`, the number of times they are taken.

    These two replace columns of the same name.
    """
    return mixing.take_documents(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", remove_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_by_source),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table.  Each stage's scratch tables go once its result is written."""
    docs = configure(spark).read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = settle(spark, name, lambda stage=stage, docs=docs: stage(spark, docs, data_dir))
    return docs
