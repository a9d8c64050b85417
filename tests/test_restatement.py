"""Late messages: which reports they outdate, and what a second run replaces."""

from __future__ import annotations

from pyspark.sql import functions as F

from feed_messages import log_frame, message, ms, wrapped
from rsvpkit.operators import documents, parse, restate
from rsvpkit.sources import store


def _parsed(spark, records):
    rows = [(0, i, arrival, wrapped(message(ms(time), "1", country=country))) for i, (time, arrival, country) in enumerate(records)]
    return parse.parse_log(log_frame(spark, rows), keep=("partition", "offset", "timestamp"))


def _store(spark, messages, folder):
    docs = documents.documents_for_hours(documents.arrival_counts(messages), documents.log_hours(messages))
    store.write_reports(docs.select(*store.keys_of(F.col("as_of"), F.col("question")), "document"), folder)


def _stored(spark, folder):
    return {(r["question"], r["report_hour"]): r["document"] for r in store.read_reports(spark, folder).collect()}


def test_only_outdated_reports_are_replaced_and_a_second_run_replaces_none(spark, scratch):
    on_time = [("2026-06-01T01:10:00", "2026-06-01 01:10:00", "us"), ("2026-06-01T08:10:00", "2026-06-01 08:10:00", "us")]
    # Arrives at 4:20, so the reports of 3:00 and 4:00 lack it; that of 5:00 does not.
    late = ("2026-06-01T01:20:00", "2026-06-01 04:20:00", "ca")
    messages = _parsed(spark, [*on_time, late])
    hours = sorted(r["h"] for r in restate.outdated_hours(messages).select(F.hour("as_of").alias("h")).collect())
    assert hours == [3, 4]
    _store(spark, messages, f"{scratch}/store")
    before, changes = _stored(spark, f"{scratch}/store"), store.VersionedTable(f"{scratch}/changes")
    replaced = restate.restate_reports(spark, messages, f"{scratch}/store", changes).collect()
    after = _stored(spark, f"{scratch}/store")
    assert {(r["question"], r["as_of"].hour) for r in replaced} == {(q, h) for q in (1, 2, 3) for h in (3, 4)}
    assert {key for key in after if after[key] != before[key]} == {(r["question"], r["as_of"].hour) for r in replaced}
    assert all('"ca"' in r["document"] and '"ca"' not in r["stored_document"] for r in replaced if r["question"] == 1)
    assert restate.restate_reports(spark, messages, f"{scratch}/store", changes).count() == 0
    assert _stored(spark, f"{scratch}/store") == after


def test_without_late_messages_nothing_is_outdated(spark, scratch):
    messages = _parsed(spark, [("2026-06-01T01:10:00", "2026-06-01 02:59:00", "us")])
    assert restate.outdated_hours(messages).count() == 0
    _store(spark, messages, f"{scratch}/store")
    assert restate.restate_reports(spark, messages, f"{scratch}/store", store.VersionedTable(f"{scratch}/c")).count() == 0
