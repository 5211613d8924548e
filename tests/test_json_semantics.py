"""JSON reading must agree with Python's json module, which wrote and validated the events."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute as B
from eventlane.functions.json import json_text, line_verdict, long_at, parse_json_text, string_at, value_kind

# Lines chosen to hit every difference between Spark's parser and Python's.
TRICKY = [
    '{"a":1}', ' {"a":1} ', '{"a":1}\t\r\n', '{"a":1} x', '{"a":1}}', '{"a":1}]', '{"a":1} {"b":2}',
    '{"a":1},{"b":2}', '{"a":NaN}', '{"a":-Infinity}', '{"a":Infinity,"b":"NaN"}', '{"s":"Infinity"}',
    "{'a':1}", '{"a":1,"a":2}', '42', '"s"', '[1]', 'null', 'true', '', '   ', '\t', '{"a":1',
    '{"a":"\u0001"}', '{"a":01}', '{"a":1.}', '﻿{"a":1}', '{"a":1}\x00', '{"a":1}\x0b', '\x0c{"a":1}',
    '{"a":123456789012345678901234567890}', '{"a":1e400}', '{"a":[1,2,]}', '{"a":1,}', 'NaN', ']', '{"a":1}]}',
    '1],[2', '1,1],[3', '{"a":1}//c', '{"a":1e5}', '{"a":-0}', '{"a": 9223372036854775808}',
    '{"a": -9223372036854775808}', '{"a":"x\\u00e9"}', '{"a":"\\ud800"}', '{"a":1} ', '[]', '{}',
    '{"event":{"user-agent":"x"}}', 'NaNx', '-Infinity', '{"a":-NaN}', '{"a":+1}',
]


def test_verdicts_match_python(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TRICKY)], "i int, value string")
    got = {r.i: r.v for r in df.select("i", line_verdict("value").alias("v")).collect()}
    for i, text in enumerate(TRICKY):
        assert got[i] == B.verdict(text), text


def test_parsed_values_match_python(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TRICKY)], "i int, value string")
    out = df.select("i", json_text(parse_json_text("value")).alias("j")).collect()
    for r in out:
        ok, expected = B.loads(TRICKY[r.i])
        # A number beyond double range and a lone surrogate escape have no exact
        # form in Spark; both only need the right verdict.
        skip = ("1e400", "\\ud800")
        if not ok or any(x in TRICKY[r.i] for x in skip):
            continue
        assert B.canon(json.loads(r.j)) == B.canon(expected), TRICKY[r.i]


def test_typed_fields(spark):
    rows = ['{"t":"x","n":5}', '{"t":5,"n":"5"}', '{"t":null,"n":5.0}', '{"n":9223372036854775808}',
            '{"t":["x"],"n":true}', '{"n":-9223372036854775808,"t":""}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "i int, value string")
    p = df.select("i", parse_json_text("value").alias("p"))
    got = {r.i: (r.t, r.n) for r in p.select("i", string_at("p", "t").alias("t"), long_at("p", "n").alias("n")).collect()}
    for i, text in enumerate(rows):
        v = json.loads(text)
        assert got[i] == (B.get_str(v, "t"), B.get_long(v, "n")), text


def test_value_kinds(spark):
    rows = ['{"a":1}', "[1]", '"s"', "1.5", "true", "null", "oops"]
    df = spark.createDataFrame([(t,) for t in rows], "value string")
    kinds = [r.k for r in df.select(F.coalesce(value_kind(parse_json_text("value")), F.lit("malformed")).alias("k")).collect()]
    assert kinds == ["object", "array", "string", "number", "boolean", "null", "malformed"]


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(min_value=-(2**70), max_value=2**70) | st.text(max_size=5)
    | st.floats(allow_nan=True, allow_infinity=True),
    lambda children: st.lists(children, max_size=3) | st.dictionaries(st.text(max_size=3), children, max_size=3),
    max_leaves=8,
)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(json_values, st.sampled_from(["", " ", "x", "}", "]", ",1", "\n"])), min_size=1, max_size=20))
def test_random_documents(spark, docs):
    texts = [json.dumps(v) + tail for v, tail in docs]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    got = {r.i: r.v for r in df.select("i", line_verdict("value").alias("v")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == B.verdict(t), t
