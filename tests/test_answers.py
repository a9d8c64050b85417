"""Stored lookup answers: what they hold, single-row reads and replacement."""

from __future__ import annotations

import json
import os
import subprocess
import sys

from rsvpkit.operators.answers import AnswerStore, lookup_answers
from rsvpkit.plans.inspect import executed_plan

REQUESTS = "request_id long, endpoint string, arg string"
EVENT = "event_name string, time long, group_name string, group_country string, group_city string, group_topics array<string>"


def _tables(spark):
    event = ("Hike", None, "Hikers", "us", "Łódź", ["Out \"doors\"", None])
    return {
        "cities": spark.createDataFrame([("us", "b"), ("us", "B"), ("pl", "Łódź")], "group_country string, group_city string"),
        "event_by_event_id": spark.createDataFrame([(7, *event)], f"event_id long, {EVENT}"),
        "groups_by_city_and_group_id": spark.createDataFrame(
            [("b", 10, None), ("b", 9, "Nine")], "group_city string, group_id long, group_name string"
        ),
        "event_by_group_id": spark.createDataFrame([(1, 20, *event), (1, 3, *event)], f"group_id long, event_id long, {EVENT}"),
    }


def _answers(spark, lookups):
    requests = spark.createDataFrame([(i, *lookup) for i, lookup in enumerate(lookups)], REQUESTS)
    return lookup_answers(requests, _tables(spark))


def test_each_distinct_lookup_is_answered_once(spark):
    lookups = [("q1", "x"), ("q1", None), ("q2", "us"), ("q2", "US"), ("q2", None), ("q3", "7"), ("q3", "007"), ("q3", "7"),
               ("q3", "7 "), ("q4", "b"), ("q5", "1"), ("report", "1"), (None, "1")]
    rows = {(r["endpoint"], r["arg"]): (r["requests"], json.loads(r["answer"])) for r in _answers(spark, lookups).collect()}
    hike = {"event_name": "Hike", "time": None, "group_name": "Hikers", "group_country": "us", "group_city": "Łódź",
            "group_topics": ["Out \"doors\"", None]}
    assert rows == {
        ("q1", None): (2, ["pl", "us"]),
        ("q2", "us"): (1, ["B", "b"]),
        ("q2", "US"): (1, []),
        ("q2", None): (1, []),
        ("q3", "7"): (2, [{"event_id": 7, **hike}]),
        ("q3", "007"): (1, [{"event_id": 7, **hike}]),
        ("q3", "7 "): (1, []),
        ("q4", "b"): (1, [{"group_city": "b", "group_id": 9, "group_name": "Nine"}, {"group_city": "b", "group_id": 10, "group_name": None}]),
        ("q5", "1"): (1, [{"group_id": 1, "event_id": 3, **hike}, {"group_id": 1, "event_id": 20, **hike}]),
    }
    assert _answers(spark, []).count() == 0


def test_one_answer_is_read_from_one_folder_and_a_rerun_replaces_all(spark, scratch):
    store = AnswerStore(f"{scratch}/answers")
    assert store.answer(spark, "q2", "us") is None and store.read(spark).count() == 0
    store.replace(_answers(spark, [("q1", None), ("q2", "us"), ("q2", None), ("q4", "b")]))
    assert json.loads(store.answer(spark, "q2", "us")) == ["B", "b"]
    assert json.loads(store.answer(spark, "q1")) == ["pl", "us"] and store.answer(spark, "q2") == "[]"
    plan = executed_plan(store.lookup(spark, "q2", "us"))
    assert "PartitionFilters: [isnotnull(endpoint" in plan and "EqualTo(arg,us)" in plan
    store.replace(_answers(spark, [("q2", "pl")]))
    assert store.answer(spark, "q2", "us") is None and json.loads(store.answer(spark, "q2", "pl")) == ["Łódź"]


READER = """
import sys
from pyspark.sql import SparkSession
from rsvpkit.operators.answers import AnswerStore
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
print(AnswerStore(sys.argv[1]).answer(spark, "q2", "us"))
"""


def test_another_process_reads_an_answer(spark, scratch):
    AnswerStore(f"{scratch}/answers").replace(_answers(spark, [("q2", "us")]))
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-c", READER, f"{scratch}/answers"], cwd=root, capture_output=True, text=True, timeout=200)
    assert json.loads(out.stdout.strip().splitlines()[-1]) == ["B", "b"]
