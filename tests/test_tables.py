"""The version rule, the keyed tables, the lookups and the event-store merge.

Messages, requests and stored events here are invented for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feed_messages import log_frame, message, ms, wrapped
from rsvpkit.operators import merge, parse, tables
from rsvpkit.plans import batch
from rsvpkit.sources import store

T = "2026-06-03T02:00:00"


def _messages(spark, records):
    return parse.parse_log(log_frame(spark, records))


def test_greatest_mtime_wins_and_null_is_lowest(spark):
    records = [
        (0, 1, T, wrapped(message(ms("2026-06-03T01:00:00"), "7", name="old"))),
        (0, 2, T, wrapped(message(None, "7", name="no clock"))),
        (1, 0, T, wrapped(message(ms("2026-06-03T01:30:00"), "007", name="new"))),
        (0, 3, T, wrapped(message(ms("2026-06-03T00:00:00"), "7", name="late arrival, older"))),
    ]
    rows = tables.events_by_id_table(_messages(spark, records)).collect()
    assert [(r["event_id"], r["event_name"]) for r in rows] == [(7, "new")]


def test_equal_mtime_goes_to_the_higher_position(spark):
    same = ms("2026-06-03T01:00:00")
    records = [
        (0, 9, T, wrapped(message(same, "7", name="p0"))),
        (1, 1, T, wrapped(message(same, "7", name="p1"))),
        (1, 2, T, wrapped(message(same, "7", name="p1 later"))),
    ]
    win = tables.winning_records(_messages(spark, records)).collect()
    assert [(r["partition"], r["offset"]) for r in win] == [(1, 2)]


def test_null_group_id_drops_the_event_but_not_its_city(spark):
    records = [(0, 1, T, wrapped(message(1, "5", group_id=None, city="Oslo", country="no")))]
    msgs = _messages(spark, records)
    assert tables.events_by_id_table(msgs).count() == 0
    assert tables.groups_by_city_table(msgs).count() == 0
    assert [tuple(r) for r in tables.cities_table(msgs).collect()] == [("no", "Oslo")]


def test_cities_compare_exactly(spark):
    records = [(0, i, T, wrapped(message(1, str(i), city=c))) for i, c in enumerate([" Oskvale ", "oskvale", "Oskvale", "Oskvale"])]
    assert tables.cities_table(_messages(spark, records)).count() == 3


def test_event_store_merge_keeps_stored_only_rows_and_is_idempotent(spark):
    stored = spark.createDataFrame(
        [
            (1, 10, "stored newer", 0, "g", "us", "c", ["a"], ms("2026-06-04T00:00:00")),
            (1, 11, "stored older", 0, "g", "us", "c", ["a"], ms("2026-06-01T00:00:00")),
            (1, 12, "stored only", 0, "g", "us", "c", ["a"], None),
            (1, 13, "stored tie", 0, "g", "us", "c", ["a"], ms("2026-06-02T00:00:00")),
        ],
        "group_id bigint, event_id bigint, event_name string, time bigint, group_name string, "
        "group_country string, group_city string, group_topics array<string>, mtime bigint",
    )
    log = _messages(
        spark,
        [
            (0, 1, T, wrapped(message(ms("2026-06-03T00:00:00"), "10", name="log older"))),
            (0, 2, T, wrapped(message(ms("2026-06-03T00:00:00"), "11", name="log newer"))),
            (0, 3, T, wrapped(message(ms("2026-06-02T00:00:00"), "13", name="log tie"))),
            (0, 4, T, wrapped(message(ms("2026-06-02T00:00:00"), "14", name="log only"))),
        ],
    )
    versions = tables.event_versions(log)
    once = merge.merge_event_store(stored, versions)
    names = {r["event_id"]: r["event_name"] for r in once.collect()}
    assert names == {10: "stored newer", 11: "log newer", 12: "stored only", 13: "log tie", 14: "log only"}
    twice = merge.merge_event_store(once, versions)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_report_store_round_trip_and_bad_numbers(spark, scratch):
    as_of = F.lit("2026-06-03 05:00:00").cast("timestamp")
    docs = spark.createDataFrame([(1, '{"a": 1}'), (2, '{"b": 2}')], "question int, document string")
    store.write_reports(docs.select(*store.keys_of(as_of, F.col("question")), "document"), scratch)
    again = spark.createDataFrame([(1, '{"a": 3}')], "question int, document string")
    store.write_reports(again.select(*store.keys_of(as_of, F.col("question")), "document"), scratch)
    assert [r[0] for r in store.stored_report(spark, scratch, "1", as_of).collect()] == ['{"a": 3}']
    assert [r[0] for r in store.stored_report(spark, scratch, "2", as_of).collect()] == ['{"b": 2}']
    later = F.lit("2026-06-03 06:00:00").cast("timestamp")
    assert store.stored_report(spark, scratch, "1", later).count() == 0
    with pytest.raises(ValueError, match="Wrong number of question"):
        store.stored_report(spark, scratch, "4", as_of)


def test_event_store_job_replaces_the_table_and_reruns_change_nothing(spark, data_root):
    folder = f"{data_root}/sf0.001"
    first = sorted(map(repr, map(tuple, batch.event_store_merge(spark, folder).collect())))
    second = sorted(map(repr, map(tuple, batch.event_store_merge(spark, folder).collect())))
    assert first == second
    stored = spark.read.parquet(f"{folder}/event_store.parquet").count()
    assert len(first) >= stored
