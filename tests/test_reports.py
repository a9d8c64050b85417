"""Windows, the three reports and their variants on a small edge-case log.

The rows are invented for the test: one group of hikers in Austin with
several versions of one event, plus rows just outside each window edge, a
right-hour-wrong-day row, a non-numeric id, empty and null topics, a message
without a clock and one without a group.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from feed_messages import log_frame, message, ms, wrapped
from rsvpkit.operators import documents, parse, reports, windows
from rsvpkit.plans import batch

AS_OF = "2026-06-03T05:00:00+00:00"
ARRIVED = "2026-06-03T04:30:00"


def _edge_messages():
    rows = [
        (1, message(ms("2026-06-02T21:59:59.999"), "100", name="Early", topics=("Outdoors",))),
        (2, message(ms("2026-06-02T22:00:00"), "100", topics=("Outdoors", "Social"))),
        (3, message(ms("2026-06-03T01:00:00"), "100", topics=("Outdoors", "Social"))),
        (4, message(ms("2026-06-03T03:59:59.999"), "100", name="Hike v2", topics=("Outdoors", "Social"))),
        (5, message(ms("2026-06-03T04:00:00"), "101", name="Late", topics=("Social",))),
        (6, message(ms("2026-06-02T02:00:00"), "200", group_id=2, group_name="Readers", country="gb", city="London", state=None, topics=("Books",))),
        (7, message(ms("2026-06-03T02:00:00"), "abc", group_id=3, group_name='Café "Z"', country="ca", city="London", state="ON", topics=("Tech", "Art", "Tech"))),
        (8, message(ms("2026-06-03T02:00:00"), "400", group_id=4, group_name="Quiet", country="de", city="Berlin", state=None, topics=())),
        (9, message(ms("2026-06-03T02:00:00"), "401", group_id=4, group_name="Quiet", country="de", city=None, state=None, topics=None)),
        (10, message(None, "500", group_id=5, group_name="Timeless", country="jp", city="Tokyo", state=None, topics=("Go",))),
        (11, message(ms("2026-06-03T02:00:00"), "600", group_id=None, group_name=None, country=None, city="Nowhere", state=None, topics=("Misc",))),
        (12, message(ms("2026-06-02T23:00:00"), "100", name="Stale", topics=(None,))),
    ]
    return rows


@pytest.fixture(scope="module")
def edge(spark):
    log = log_frame(spark, [(0, seq, ARRIVED, wrapped(obj)) for seq, obj in _edge_messages()])
    return parse.parse_log(log, keep=("partition", "offset", "timestamp")).cache()


def _offsets(df):
    return sorted(r["offset"] for r in df.select("offset").collect())


def test_window_edges(edge):
    assert _offsets(windows.window(edge, AS_OF, 6)) == [2, 3, 4, 7, 8, 9, 11, 12]
    assert _offsets(windows.window(edge, AS_OF, 6, "hour_of_day")) == [2, 3, 4, 6, 7, 8, 9, 11, 12]
    assert _offsets(windows.window(edge, AS_OF, 3)) == [3, 4, 7, 8, 9, 11]


@pytest.mark.parametrize("report_hour", range(24))
def test_both_modes_agree_within_one_day(spark, report_hour):
    # One invented message per minute over the 24 hours before the report hour.
    base = ms("2026-06-03T00:00:00") + report_hour * 3600000
    rows = spark.range(0, 24 * 60).selectExpr(f"{base} - (id + 1) * 60000 AS mtime")
    for hours in (6, 3):
        absolute = windows.window(rows, base, hours).count()
        by_hour = windows.window(rows, base, hours, "hour_of_day").count()
        assert absolute == by_hour == hours * 60


def test_labels_wrap_at_midnight():
    assert windows.window_labels(AS_OF, 6) == ("22:00", "4:00")
    assert windows.window_labels(AS_OF, 3) == ("1:00", "4:00")
    assert windows.window_labels("2026-06-03T00:00:00", 3) == ("20:00", "23:00")


def test_events_per_country(edge):
    got = {r[0]: r[1] for r in reports.events_per_country(windows.window(edge, AS_OF, 6)).collect()}
    assert got == {"ca": 1, "de": 2, "us": 4}
    distinct = reports.distinct_events_per_country(windows.window(edge, AS_OF, 6)).collect()
    assert {r[0]: r[1] for r in distinct} == {"ca": 1, "de": 2, "us": 1}


def test_groups_per_state_variants(edge):
    w3 = windows.window(edge, AS_OF, 3)
    assert {r[0]: r[1] for r in reports.groups_per_state(w3).collect()} == {"ON": ['Café "Z"'], "TX": ["Hikers", "Hikers"]}
    us = reports.groups_per_state(w3, country="us", distinct=True).collect()
    assert {r[0]: r[1] for r in us} == {"TX": ["Hikers"]}


def test_top_topic_ties_go_to_the_lower_name(edge):
    top = reports.top_topic_per_country(windows.window(edge, AS_OF, 6)).collect()
    assert {r[0]: (r[1], r[2]) for r in top} == {"ca": ("Tech", 2), "us": ("Outdoors", 3)}


def test_top_k_ranks_are_distinct(edge):
    ranked = reports.top_topics(reports.topic_counts(windows.window(edge, AS_OF, 6)), 3).collect()
    us = sorted((r["rank"], r["group_topic"]) for r in ranked if r["group_country"] == "us")
    assert us == [(1, "Outdoors"), (2, "Social")]


def test_documents_of_one_hour(edge):
    docs = {r["question"]: json.loads(r["document"]) for r in documents.documents_for_hour(edge, AS_OF).collect()}
    assert docs[1] == {"time_start": "22:00", "time_end": "4:00", "statistics": [{"ca": 1}, {"de": 2}, {"us": 4}]}
    assert docs[2]["statistics"] == [{"ON": ['Café "Z"']}, {"TX": ["Hikers", "Hikers"]}]
    assert docs[3]["statistics"] == [{"ca": {"Tech": 2}}, {"us": {"Outdoors": 3}}]


def test_an_hour_without_messages_has_empty_statistics(edge):
    docs = documents.documents_for_hour(edge, "2030-01-01T00:00:00+00:00").collect()
    assert sorted(json.loads(r["document"])["statistics"] == [] for r in docs) == [True, True, True]


def test_all_hours_count_only_arrived_records(spark, edge):
    # Every edge message arrived at 04:30, so the 04:00 run sees nothing and the 05:00 run sees them all.
    hours = documents.hour_range(spark, ms("2026-06-03T04:00:00"), ms("2026-06-03T05:00:00"))
    got = documents.documents_for_hours(documents.arrival_counts(edge), hours).collect()
    by_hour = {(r["as_of"].hour, r["question"]): json.loads(r["document"])["statistics"] for r in got}
    assert by_hour[(4, 1)] == []
    assert by_hour[(5, 1)] == [{"ca": 1}, {"de": 2}, {"us": 4}]


def test_report_one_from_hourly_cells(edge):
    from_cells = reports.events_per_country_from_hours(reports.country_hourly_counts(edge), AS_OF).collect()
    direct = reports.events_per_country(windows.window(edge, AS_OF, 6)).collect()
    assert sorted(map(tuple, from_cells)) == sorted(map(tuple, direct))


def test_group_shares_add_up_per_country_hour(spark, sf001):
    shares = batch.hot_group_share(spark, sf001)
    totals = shares.groupBy("hour_start", "group_country").agg(F.sum("share").alias("s"), F.sum("count").alias("n"),
                                                                F.max("country_count").alias("c"))
    assert totals.where((F.abs(F.col("s") - 1) > 1e-9) | (F.col("n") != F.col("c"))).count() == 0


def test_late_arrival_buckets_cover_every_message(spark, sf001):
    late = batch.late_arrivals(spark, sf001).agg(F.sum("count")).first()[0]
    assert late == spark.read.parquet(f"{sf001}/rsvp_log.parquet").count()


@pytest.mark.parametrize(
    ("arrival", "lag"),
    [
        ("2026-06-03T02:58:00", "ahead"),
        ("2026-06-03T03:59:00", "on_time"),
        ("2026-06-03T04:00:00", "within_window"),
        ("2026-06-03T08:59:00", "within_window"),
        ("2026-06-03T09:00:00", "missed"),
    ],
)
def test_lateness_follows_the_whole_hours_at_which_runs_start(spark, arrival, lag):
    log = log_frame(spark, [(0, 0, arrival, wrapped(message(ms("2026-06-03T02:59:00"), "1")))])
    found = reports.late_arrivals(parse.parse_log(log, keep=("timestamp",))).collect()
    assert [(row["lag"], row["count"]) for row in found] == [(lag, 1)]


@pytest.mark.parametrize("mtime", [-(2**63), 2**63 - 1])
def test_a_time_outside_the_calendar_does_not_stop_a_report(spark, mtime):
    good = message(ms("2026-06-03T02:59:00"), "1")
    log = log_frame(spark, [(0, 0, ARRIVED, wrapped(message(mtime, "2"))), (0, 1, ARRIVED, wrapped(good))])
    messages = parse.parse_log(log, keep=("timestamp",))
    assert [row["count"] for row in reports.country_hourly_counts(messages).collect()] == [1]
    assert sum(row["count"] for row in reports.late_arrivals(messages).collect()) == 2


def test_stored_report_hours_do_not_depend_on_the_session_zone(spark, sf001):
    def answers():
        return sorted((r["request_id"], r["document"] or "") for r in batch.report_fetch(spark, sf001).collect())

    utc = answers()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert answers() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_large_documents_are_handed_out_by_many_tasks(spark):
    stored = spark.sql("SELECT timestamp'2026-06-01 05:00:00' AS report_hour, q AS question, repeat(q, if(q = 2, 10000, 10)) AS document FROM VALUES (1), (2) AS t(q)")
    asked = spark.sql(
        "SELECT nullif(id, 7) AS request_id, nullif(id % 4, 0) AS question, timestamp'2026-06-01 05:00:00' AS report_hour FROM range(400)"
    )
    fetched = documents.fetch_documents(asked, stored, task_bytes=50_000)
    by_task = fetched.groupBy(F.spark_partition_id()).agg(F.sum(F.octet_length("document")).alias("bytes")).collect()
    assert max(r["bytes"] or 0 for r in by_task) <= 250_000  # of a million
    answers = {1: "1" * 10, 2: "2" * 10_000}
    got = sorted(((r["request_id"], r["question"], r["document"]) for r in fetched.collect()), key=repr)
    assert got == sorted(((None if i == 7 else i, i % 4 or None, answers.get(i % 4)) for i in range(400)), key=repr)
