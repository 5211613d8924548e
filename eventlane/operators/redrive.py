"""Dead letters back to the raw topic: repair misspelt keys, check again, publish what passes.

Dead letters are read once: the outcomes that a run has stored say up to which offset, and a run that
was stopped is completed by the next call (see ledger.py).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.functions.json import is_object, json_text, long_at, with_parsed_json
from eventlane.operators.collector import REQUIRED_KEYS
from eventlane.operators.ledger import Ledger, add_missing
from eventlane.sources.topics import DEFAULT_PARTITIONS, INVALID_TOPIC, RAW_TOPIC, TopicLog, as_text, path_exists

OUTCOMES = ("partition int, offset bigint, outcome string, repaired boolean, missing array<string>, event_id bigint, value_text string, "
            "run string")


def _misspelt(keys: Column, name: str) -> Column:
    """The one key that equals an absent `name` but for ASCII case, else null."""
    small = lambda k: F.translate(k, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    alike = F.filter(keys, lambda k: small(k) == name)
    return F.when(~F.array_contains(keys, name) & (F.size(alike) == 1), F.get(alike, F.lit(0)))


def repair_letters(letters: DataFrame) -> DataFrame:
    """What becomes of each dead letter: partition, offset, outcome, repaired, missing, event_id, value_text.

    Where type, package_id or event is absent and exactly one key equals it but for case, that key is renamed.
    Objects that then hold all three are `republished`, with value_text as their new value; all others are `kept`.
    """
    rows = with_parsed_json(letters.select("partition", "offset", as_text("value").alias("text")), "text", "parsed")
    fields = F.try_variant_get("parsed", "$", "map<string,variant>")
    rows = rows.select("partition", "offset", "parsed", F.when(is_object("parsed"), fields).alias("fields"))
    keys = F.map_keys("fields")
    rows = rows.select("*", *[_misspelt(keys, k).alias(f"_{k}") for k in REQUIRED_KEYS])
    wrong = [F.col(f"_{k}") for k in REQUIRED_KEYS]

    def renamed(key: Column) -> Column:
        return F.coalesce(*[F.when(key == w, k) for k, w in zip(REQUIRED_KEYS, wrong)], key)

    missing = F.array_compact(F.array(*[F.when(~F.array_contains(keys, k) & w.isNull(), k) for k, w in zip(REQUIRED_KEYS, wrong)]))
    value = json_text(F.transform_keys(F.map_filter("fields", lambda k, _: k != "id"), lambda k, _: renamed(k)))
    passes = F.coalesce(F.size("missing") == 0, F.lit(False)) & F.col("missing").isNotNull()
    rows = rows.withColumn("missing", F.when(F.col("fields").isNotNull(), missing))
    return rows.select(
        "partition", "offset", F.when(passes, "republished").otherwise("kept").alias("outcome"),
        F.coalesce(*wrong).isNotNull().alias("repaired"), "missing", F.when(F.col("fields").isNotNull(), long_at("parsed", "id")).alias("event_id"),
        F.when(passes, value).alias("value_text"))


def _raw_records(outcomes: DataFrame) -> DataFrame:
    """Raw-topic records of the republished letters; a header names the letter."""
    event_id = F.col("event_id")
    letter = F.struct(F.lit("dead_letter").alias("key"), F.concat_ws(":", "partition", "offset").cast("binary").alias("value"))
    return outcomes.where("outcome = 'republished'").select(
        F.when(event_id.isNotNull(), F.to_json(F.struct(event_id.alias("id")))).cast("binary").alias("key"),
        F.col("value_text").cast("binary").alias("value"), F.lit(RAW_TOPIC).alias("topic"),
        F.coalesce(F.pmod(event_id, F.lit(DEFAULT_PARTITIONS)), F.lit(0)).cast("int").alias("partition"), F.array(letter).alias("headers"))


def redriven(spark: SparkSession, path: str) -> DataFrame:
    """The outcomes of all runs so far; kept letters name what they miss."""
    if not path_exists(spark, f"{path}/outcomes"):
        return spark.createDataFrame([], OUTCOMES).drop("run")
    return Ledger(spark, f"{path}/ledger").of_runs(spark.read.schema(OUTCOMES).parquet(f"{path}/outcomes"), "planned").drop("run")


def redrive_dead_letters(records: DataFrame, path: str, log: TopicLog) -> None:
    """Judge the dead letters in `records` that came after the last call, and publish those that pass to `log`."""
    spark = records.sparkSession

    def plan(run: str) -> None:
        # One row per partition.
        seen = F.broadcast(redriven(spark, path).groupBy("partition").agg(F.max("offset").alias("seen")))
        letters = records.where(F.col("topic") == INVALID_TOPIC).join(seen, "partition", "left") \
            .where(F.col("seen").isNull() | (F.col("offset") > F.col("seen")))
        repair_letters(letters).withColumn("run", F.lit(run)).write.mode("append").parquet(f"{path}/outcomes")

    def publish(run: str, again: bool) -> None:
        there = log.read(spark, RAW_TOPIC) if again and (log.format == "kafka" or path_exists(spark, log.path)) else None
        log.append(add_missing(_raw_records(spark.read.schema(OUTCOMES).parquet(f"{path}/outcomes").where(F.col("run") == run)), there, ["headers"]))

    Ledger(spark, f"{path}/ledger").run(plan, {"topic": publish})
