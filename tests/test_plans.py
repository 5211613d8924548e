"""Physical plans: stateless steps stay on the JVM without shuffles; filters reach the scan."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from eventlane.operators.decode import decode_events, flatten_events
from eventlane.operators.lines import parse_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stateless_steps_have_no_python_and_no_exchange(spark, small_dir):
    recs = spark.read.parquet(os.path.join(small_dir, "topic_records.parquet"))
    lines = spark.read.parquet(os.path.join(small_dir, "event_lines.parquet"))
    for df in (flatten_events(recs), decode_events(recs), parse_lines(lines)):
        plan = _plan(df)
        assert "Exchange" not in plan
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_flatten_reads_only_needed_columns(spark, small_dir):
    recs = spark.read.parquet(os.path.join(small_dir, "topic_records.parquet"))
    plan = _plan(flatten_events(recs).select("customer_id"))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,web.clickstream.raw.events)]" in plan
    assert "ReadSchema: struct<key:binary,value:binary,topic:string>" in plan
