"""The envelope codec: wrapping and unwrapping JSON string literals."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rsvpkit.functions.envelope import payload_text, unwrap_text, wrap_line


def _unwrap(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(unwrap_text(F.col("t"))).collect()]


def test_unwrap_resolves_every_escape(spark):
    literal = json.dumps('a"b\\cé\n\t\U0001f600 中')
    assert _unwrap(spark, [literal]) == ['a"b\\cé\n\t\U0001f600 中']


def test_surrogate_pair_escape(spark):
    assert _unwrap(spark, ['"\\ud83d\\ude00"']) == ["\U0001f600"]


def test_text_that_is_not_one_literal_passes_through(spark):
    cases = ['{"a": 1}', '"trunc', '"{\\"a\\"', '"a" "b"', '"a","b"', "ping", "", "[1]", ' "x" ', '"x" junk']
    assert _unwrap(spark, cases) == cases


def test_null_payload_stays_null(spark):
    df = spark.createDataFrame([(None,), (b"",), (json.dumps("x").encode(),)], "v binary")
    assert [r[0] for r in df.select(payload_text(F.col("v"))).collect()] == [None, "", "x"]


# Invented lines for the round trip: any Unicode text, control characters included.
@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(min_size=1, max_size=40), min_size=1, max_size=20))
def test_wrap_then_unwrap_gives_the_line(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    back = df.select(payload_text(wrap_line(F.col("line"))).alias("t"), "line").collect()
    assert all(r["t"] == r["line"] for r in back)


def test_wrapped_value_is_a_json_literal(spark):
    df = spark.createDataFrame([('{"k": "v\\u00e9"}',)], "line string")
    value = df.select(wrap_line(F.col("line"))).first()[0]
    assert json.loads(bytes(value).decode("utf-8")) == '{"k": "v\\u00e9"}'
