"""Compacting keyed tables under a stream changes no table, whatever happens around it."""

from __future__ import annotations

import pytest

from feed_messages import log_frame, message, wrapped
from rsvpkit.operators import parse, tables
from rsvpkit.schema import TABLE_KEYS
from rsvpkit.sources import store
from rsvpkit.sources.pointer import ChangedMeanwhile, Pointer
from rsvpkit.streaming.keyed_tables import ALL_TABLES, KeyedTableStream

ARRIVAL = "2026-06-01 01:00:00"


def _batches(spark):
    """Four micro-batches: newer and older versions of an event, a tie, a null time, a moved group and repeats."""
    messages = [
        [message(100, "1", "First"), message(None, "2", "Timeless"), message(50, "3", "Walk", city="Graz")],
        [message(300, "1", "Third"), message(40, "3", "Older walk", city="Linz"), message(7, "x", "No number")],
        [message(200, "1", "Second, late"), message(50, "3", "Walk again"), message(None, "2", "Timeless 2")],
        [message(300, "1", "Third, repeated"), message(400, "4", None, group_id=2, topics=None)],
    ]
    position = iter(range(100))
    return [log_frame(spark, [(0, next(position), ARRIVAL, wrapped(m)) for m in batch]) for batch in messages]


def _rows(frame):
    return sorted(map(repr, frame.collect()))


def _expected(batches):
    log = batches[0]
    for batch in batches[1:]:
        log = log.unionByName(batch)
    parsed = parse.parse_log(log)
    made = (tables.cities_table, tables.events_by_id_table, tables.groups_by_city_table, tables.events_by_group_table)
    return {name: _rows(table(parsed)) for name, table in zip(ALL_TABLES, made, strict=True)}


def _content(spark, job):
    return {name: _rows(job.read(spark, name)) for name in job.names}


def _versions_per_key(spark, job):
    return {job.tables[n].slices(spark).groupBy(*TABLE_KEYS[n]).count().agg({"count": "max"}).first()[0] for n in job.names}


@pytest.mark.parametrize("after", [[0], [1], [0, 1, 2], [2, 2]])
def test_compaction_at_any_point_changes_no_table(spark, scratch, after):
    batches = _batches(spark)
    for number, batch in enumerate(batches):
        KeyedTableStream(scratch).process(batch, number)  # each batch as a new process
        for _ in range(after.count(number)):
            KeyedTableStream(scratch).compact(spark)
            assert _versions_per_key(spark, KeyedTableStream(scratch)) == {1}
        assert _content(spark, KeyedTableStream(scratch)) == _expected(batches[: number + 1])


def test_a_batch_replayed_after_compaction_changes_nothing(spark, scratch):
    batches, job = _batches(spark), KeyedTableStream(scratch)
    for number in range(3):
        job.process(batches[number], number)
    job.compact(spark)
    job.process(batches[2], 2)
    assert _content(spark, job) == _expected(batches[:3]) and _versions_per_key(spark, job) == {1}
    job.process(batches[3], 3)
    assert _content(spark, job) == _expected(batches)
    assert [p.rsplit("=", 1)[1] for p in job.tables["cities"].replaced(spark)] == ["0", "1", "2"]


def test_the_stream_compacts_itself_and_leaves_out_the_batch_in_progress(spark, scratch):
    batches, job = _batches(spark), KeyedTableStream(scratch, compact_every=2)
    for number, batch in enumerate(batches):
        job.process(batch, number)
    job.process(batches[2], 2)  # replayed: compaction must not take its earlier slice as complete
    assert len(job.tables["event_by_group_id"].replaced(spark)) == 2
    assert _content(spark, job) == _expected(batches)


def test_a_broken_or_wrong_compaction_leaves_the_old_tables(spark, scratch, monkeypatch):
    batches, job = _batches(spark), KeyedTableStream(scratch)
    for number in range(2):
        job.process(batches[number], number)
    before = _content(spark, job)

    digests = iter(range(100))
    monkeypatch.setattr(store, "_digest", lambda rows: next(digests))
    with pytest.raises(store.CompactionMismatch):
        job.compact(spark)
    monkeypatch.undo()

    def stop(*_):
        raise OSError("the process ends here")

    monkeypatch.setattr(Pointer, "replace", stop)
    with pytest.raises(OSError):
        job.compact(spark)
    monkeypatch.undo()
    assert _content(spark, job) == before
    job.compact(spark)
    assert _content(spark, job) == before and _versions_per_key(spark, job) == {1}


def test_only_one_of_two_writers_moves_a_pointer(spark, scratch):
    pointer = Pointer(f"{scratch}/pointer")
    assert pointer.read(spark) == (0, None)
    pointer.replace(spark, "ä 1", 0)
    with pytest.raises(ChangedMeanwhile):
        pointer.replace(spark, "b", 0)
    assert pointer.read(spark) == (1, "ä 1")


def test_an_empty_table_compacts_to_nothing(spark, scratch):
    job = KeyedTableStream(scratch)
    job.compact(spark)
    assert job.read(spark, "cities").count() == 0
