"""Distinct counts from stored sketches against exact counts."""

from __future__ import annotations

from collections import defaultdict

from feed_messages import log_frame, ms
from rsvpkit.operators import documents, parse, rolling
from rsvpkit.plans import batch
from rsvpkit.schema import HOUR_MS

RSVPS = "mtime long, group_country string, event_id string, member_id long"


def _counts(spark, store, hours):
    return {(r["as_of"].hour, r["group_country"]): (r["events"], r["members"]) for r in rolling.distinct_counts(store.read(spark), hours).collect()}


def test_estimates_are_close_to_exact_counts(spark, sf001):
    exact = defaultdict(lambda: (set(), set()))
    hours = {int(r["as_of"].timestamp() * 1000) for r in documents.log_hours(batch.log_table(spark, sf001)).collect()}
    for r in parse.parse_rsvps(batch.log_table(spark, sf001)).where("mtime is not null and group_country is not null").collect():
        for later in range(2, 8):
            as_of = (r["mtime"] // HOUR_MS + later) * HOUR_MS
            if as_of in hours:
                events, members = exact[as_of, r["group_country"]]
                events.update({r["event_id"]} - {None})
                members.update({r["member_id"]} - {None})
    found = {(int(r["as_of"].timestamp() * 1000), r["group_country"]): r for r in batch.rolling_distinct_counts(spark, sf001).collect()}
    assert found.keys() == exact.keys()
    for key, sets in exact.items():
        for name, members in zip(("events", "members"), sets, strict=True):
            assert abs(found[key][name] - len(members)) <= (1 if len(members) < 20 else 0.05 * len(members)), (key, name)


def test_later_loads_add_to_an_hour_and_repeated_ones_change_nothing(spark, scratch):
    at, store = ms("2026-06-01T01:10:00"), rolling.SketchStore(f"{scratch}/sketches")
    hours = documents.hour_range(spark, ms("2026-06-01T03:00:00"), ms("2026-06-01T09:00:00"))
    first = spark.createDataFrame([(at, "us", "1", 1), (at, "us", "1", 2), (at, "us", None, None), (at, None, "9", 9), (None, "us", "9", 9)], RSVPS)
    store.add(first)
    assert _counts(spark, store, hours) == {(hour, "us"): (1, 2) for hour in range(3, 9)}
    later = spark.createDataFrame([(at, "us", "2", 2), (at + HOUR_MS, "us", "1", 3), (at, "ca", None, 1)], RSVPS)
    for _ in range(2):
        store.add(later)
        expected = {(3, "us"): (2, 2), (9, "us"): (1, 1)} | {(hour, "us"): (2, 3) for hour in range(4, 9)}
        assert _counts(spark, store, hours) == expected | {(hour, "ca"): (0, 1) for hour in range(3, 9)}


def test_an_empty_log_gives_no_counts(spark, scratch):
    store = rolling.SketchStore(f"{scratch}/sketches")
    store.add(parse.parse_rsvps(log_frame(spark, [])))
    assert _counts(spark, store, documents.hour_range(spark, 0, HOUR_MS)) == {}
