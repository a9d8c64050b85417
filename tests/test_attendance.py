"""The attendance stream: retraction of changed RSVPs, restarts, replays and compaction."""

from __future__ import annotations

import glob
import os
import random

import pytest

from feed_messages import log_frame, message, wrapped
from rsvpkit.sources.log import LogSource
from rsvpkit.streaming.attendance import AttendanceStream

ARRIVAL = "2026-06-01 01:00:00"


def _rsvp(mtime, rsvp_id, event_id, response):
    return {**message(mtime, event_id), "rsvp_id": rsvp_id, "response": response}


def _plain(records):
    """Attendance by keeping the latest version of every RSVP in a dictionary."""
    latest = {}
    for offset, m in records:
        if m["rsvp_id"] is None or not str(m["event"]["event_id"]).isdigit():
            continue
        version = (m["mtime"] is not None, m["mtime"] or 0, offset)
        if version > latest.get(m["rsvp_id"], ((),))[0] or m["rsvp_id"] not in latest:
            latest[m["rsvp_id"]] = (version, int(m["event"]["event_id"]), m["response"])
    counts = {}
    for _, event, response in latest.values():
        yes, no = counts.get(event, (0, 0))
        counts[event] = (yes + (response == "yes"), no + (response == "no"))
    return counts


@pytest.fixture(scope="module")
def records():
    chance = random.Random(1)
    ids = [5, 6, 7, 300, 10**12, 2**62, None]
    return [
        (offset, _rsvp(chance.choice([None, *range(20)]), chance.choice(ids), chance.choice(["1", "2", "3", "x"]),
                       chance.choice(["yes", "no", "waitlist", "Yes", None])))
        for offset in range(90)
    ]


def _read(spark, root):
    return {r["event_id"]: (r["attending"], r["declined"]) for r in AttendanceStream(root).read(spark).collect()}


def test_attendance_equals_a_plain_count_after_every_restart_and_replay(spark, scratch, records):
    source, checkpoint = LogSource(path=f"{scratch}/log", max_per_trigger=1), f"{scratch}/checkpoint"
    assert _read(spark, scratch) == {}
    shuffled = random.Random(2).sample(records, len(records))
    for end in (30, 60, 90):
        # Records arrive out of order, and some a second time.
        part = shuffled[end - 30 : end] + shuffled[: end // 5]
        frame = log_frame(spark, [(0, offset, ARRIVAL, wrapped(m)) for offset, m in part])
        frame.coalesce(1).write.mode("append").parquet(source.path)
        AttendanceStream(scratch).run(spark, source, checkpoint)
        assert _read(spark, scratch) == _plain(shuffled[:end])
        if end == 60:
            AttendanceStream(scratch).table.compact(spark)
            assert _read(spark, scratch) == _plain(shuffled[:60])
    for mark in (f"{checkpoint}/commits/2", f"{checkpoint}/commits/.2.crc"):
        if glob.glob(mark):
            os.remove(mark)
    AttendanceStream(scratch).run(spark, source, checkpoint)
    assert _read(spark, scratch) == _plain(records)
