"""Mixing sources: targets against plain repeated sharing, and what the sample takes of every source."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rsvpkit.llm import mixing
from rsvpkit.llm.ordering import with_positions
from rsvpkit.llm.storage import saved

TEXTS = "doc_id long, source string, text string, target string, size string, liked double"


def _targets(sizes, weights, share, most):
    """Shares by weight, where what exceeds a source's limit is shared again until nothing does."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = share * sum(sizes.values()), set()
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        open_ = sum(weight[s] for s in order if s not in full)
        given = {s: most * sizes[s] if s in full else rest * weight[s] / open_ for s in order}
        over = {s for s in order if s not in full and given[s] > most * sizes[s]}
        if not over:
            return given
        full |= over


@pytest.fixture(scope="module")
def mixed_in(spark):
    chance = random.Random(2)
    rows = []
    for i in range(3000):
        source = "hot" if i % 3 == 0 else chance.choice(["a", "b", "ä", "", "Z", None])
        if source == "b" and i % 5:
            continue
        rows.append((i, source, " \n".join(["word"] * chance.randint(0, 40)), "x", "y", chance.choice([0.5, 1.0, 2.0])))
    rows += [(5000, "a", None, "x", "y", None), (5001, "a", "", "x", "y", 1.0), (5002, "empty", " ", "x", "y", 1.0)]
    return rows, saved(spark.createDataFrame(rows, TEXTS), "texts")


def test_targets_equal_repeated_sharing_and_are_met(mixed_in):
    rows, frame = mixed_in
    out = mixing.mix_sources(frame, (3, 1, 2), 1.5, 2).collect()
    assert sorted(r["doc_id"] for r in out) == sorted(r[0] for r in rows)
    words = {r[0]: len((r[2] or "").split()) for r in rows}
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in out:
        assert r["size"] == words[r["doc_id"]] and r["taken"] == r["copies"] * r["size"] <= 2 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
    want = _targets(sizes, (3, 1, 2), 1.5, 2)
    assert any(want[s] == 2 * sizes[s] > 0 for s in want) and any(want[s] < 2 * sizes[s] for s in want)
    for r in out:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(want[r["source"]])
    for source, words_taken in taken.items():
        assert abs(words_taken - want[source]) <= 20.5, source  # half of the longest text


def test_reruns_agree_and_another_seed_does_not(mixed_in):
    def copies(seed, parts):
        return {r["doc_id"]: r["copies"] for r in mixing.mix_sources(mixed_in[1].repartition(parts), (3, 1, 2), 1.5, 2, seed=seed).collect()}

    assert copies(0, 2) == copies(0, 7) != copies(1, 2)


def test_liked_documents_are_taken_more_often_in_proportion(mixed_in):
    rows, frame = mixed_in
    liked = {r[0]: r[5] for r in rows}
    out = mixing.mix_sources(frame, (1,), 1.2, 2, preference=F.col("liked")).where("source = 'hot'").collect()
    taken, size = defaultdict(int), defaultdict(int)
    for r in out:
        taken[liked[r["doc_id"]]] += r["taken"]
        size[liked[r["doc_id"]]] += r["size"]
    rate = {k: taken[k] / size[k] for k in size}
    assert rate[2.0] / rate[1.0] == pytest.approx(2, rel=0.25) and rate[1.0] / rate[0.5] == pytest.approx(2, rel=0.35)


def test_an_empty_table_and_one_without_words(spark):
    empty = spark.createDataFrame([], TEXTS)
    assert mixing.mix_sources(empty, (3, 1, 2), 1.5, 2).count() == 0
    blank = spark.createDataFrame([(1, "a", None, None, None, None), (1, None, " ", None, None, None)], TEXTS)
    assert {(r["taken"], r["target"]) for r in mixing.mix_sources(blank, (3,), 1.5, 2).collect()} == {(0, 0.0)}


@pytest.mark.parametrize("amount", ["1", "id", "if(id % 3 = 0, 0, id)"])
@pytest.mark.parametrize("hot", [False, True])
def test_positions_follow_a_plain_sort(spark, hot, amount):
    """One key may hold a third of the rows; all others keep the places of a plain sort."""
    key = F.when((F.col("id") % 3 == 0) & F.lit(hot), 7).when(F.col("id") % 50 == 1, None).otherwise(F.xxhash64("id"))
    rows = saved(spark.range(9000).select("id", key.alias("k"), F.expr(amount).cast("long").alias("n")), "rows")
    placed, count, total = with_positions(rows, "k", "id", "n")
    placed = sorted(placed.collect(), key=lambda r: r["rows_before"])
    assert [r["rows_before"] for r in placed] == list(range(9000)) and count == 9000
    plain = sorted(placed, key=lambda r: (r["k"] is not None, r["k"] or 0, r["id"]))
    assert [r["k"] for r in placed] == [r["k"] for r in plain]
    unique = [(p["id"], q["id"]) for p, q in zip(placed, plain, strict=True) if p["k"] not in (None, 7)]
    assert all(a == b for a, b in unique)
    before = 0
    for r in placed:
        assert r["amount_before"] == before
        before += r["n"]
    assert total == before
