"""Jobs called again with the same output; long chains, long strings and large numbers."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from eventlane.functions.json import with_parsed_json
from eventlane.operators.components import connected_components
from eventlane.operators.graph import identity_stitching
from eventlane.operators.packaging import number_objects
from eventlane.operators.sequence import with_previous
from eventlane.sources.topics import header_int


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_numbering_does_not_depend_on_partitions(spark, coalesce):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        lines = spark.range(300000).selectExpr("if(id % 3 = 0, 'small', 'large') source", "id line_no", "repeat('x', 50) value")
        wrong = number_objects(lines.repartition(11)).withColumn(
            "want", F.expr("if(source = 'small', line_no div 3, line_no - line_no div 3 - 1)")).where("n <> want")
        assert wrong.where("value <> ''").count() == 0
        before = with_previous(lines.repartition(7), "source", "line_no", ["line_no"])
        assert before.where("value <> '' AND line_no - prev_line_no NOT IN (1, 2, 3)").count() == 0
        assert before.where("prev_line_no IS NULL").count() == 2
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(1000).selectExpr("(id * 7919) % 1009 a", "((id + 1) * 7919) % 1009 b")
    assert connected_components(chain).select("component").distinct().count() == 1


def test_a_long_chain_of_customers_is_one_identity(spark):
    flat = spark.range(400).selectExpr("explode(array(id, id + 1)) customer_id", "string(id) ip", "'agent' user_agent")
    assert identity_stitching(flat).select("identity_id").distinct().count() == 1


def test_long_strings_next_to_nan(spark):
    text = json.dumps({"a": "x\\\" " * 200000, "b": 1}).replace("1}", "NaN}")
    df = spark.createDataFrame([(text,)], "value string")
    assert with_parsed_json(df, "value", "p").where("p IS NOT NULL").count() == 1


def test_schema_ids_of_any_length(spark):
    rows = spark.sql("SELECT array(struct('schema_id' AS key, cast(v AS binary) AS value)) headers, v FROM VALUES "
                     "('2000000001'), ('000000000003'), ('99999999999'), ('x') AS t(v)")
    assert [r[0] for r in rows.select(header_int("schema_id")).collect()] == [2000000001, 3, None, None]
