"""Related groups and event history where one member or event has very many rows."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from rsvpkit.operators import history, overlap


@pytest.mark.parametrize("block", [3, 1000])
def test_shared_members_do_not_depend_on_how_busy_members_are_split(spark, block):
    chance = random.Random(1)
    pairs = {(chance.randrange(30), chance.randrange(25)) for _ in range(150)} | {(99, g) for g in range(25)}
    groups = {}
    for member, group in pairs:
        groups.setdefault(member, []).append(group)
    want = Counter(pair for held in groups.values() for pair in combinations(sorted(held), 2))
    frame = spark.createDataFrame(sorted(pairs), "member_id long, group_id long")
    got = {(r["low"], r["high"]): r["shared_members"] for r in overlap.shared_members(frame, block).collect()}
    assert got == dict(want)


def test_equal_fractions_tie_and_a_lone_group_has_no_row(spark):
    # Group 1 shares 1 of 3 members with group 3 and 2 of 6 with group 2; group 9 shares none.
    held = {1: [1, 2, 3], 2: [1, 2, 4, 5, 6], 3: [3], 9: [8]}
    frame = spark.createDataFrame([(m, g) for g, members in held.items() for m in members], "member_id long, group_id long")
    rows = [tuple(r) for r in overlap.related_groups(frame).collect()]
    assert sorted(r for r in rows if r[0] == 1) == [(1, 2, 2, 2 / 6, 1), (1, 3, 1, 1 / 3, 2)]
    assert {r[0] for r in rows} == {1, 2, 3}


def test_versions_of_a_busy_event_span_minutes_and_names_come_back(spark):
    names = ["A"] * 4 + [None] * 3 + ["A"] * 2 + ["B"]
    rows = [(0, i, 20_000 * i, "5", 1, name, 7) for i, name in enumerate(names)]
    rows += [(0, 50, None, "5", 1, "C", 7), (0, 51, 9, "5", None, "C", 7), (0, 52, 9, "x", 1, "C", 7)]
    schema = "partition int, offset long, mtime long, event_id string, group_id long, event_name string, event_time long"
    got = sorted(tuple(r) for r in history.event_history(spark.createDataFrame(rows, schema)).collect())
    assert got == [(5, 1, "A", 7, 0, 80000), (5, 2, None, 7, 80000, 140000), (5, 3, "A", 7, 140000, 180000), (5, 4, "B", 7, 180000, None)]
