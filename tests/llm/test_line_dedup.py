"""Line deduplication against a comparison of all pairs of lines.

All lines are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

from rsvpkit.llm import line_dedup, storage


def word_set(line: str) -> set[str]:
    return set(line.lower().split())


def repeated(texts: list[str | None]) -> set[tuple[int, int]]:
    """Places of the lines that have at least 0.8 of all words in common with an earlier line."""
    lines = [(i, n, word_set(line)) for i, text in enumerate(texts) for n, line in enumerate((text or "").split("\n"))]
    lines = [line for line in lines if line[2]]
    return {
        (doc_id, line_no)
        for at, (doc_id, line_no, own) in enumerate(lines)
        if any(5 * len(own & other) >= 4 * len(own | other) for _, _, other in lines[:at])
    }


def edited(line: list[str], rng: random.Random) -> str:
    """The line with up to a fifth of its words changed, dropped or moved."""
    words = list(line)
    for _ in range(rng.randrange(1 + len(words) // 5)):
        at = rng.randrange(len(words))
        words[at : at + 1] = rng.choice([["changed"], [f"new{rng.randrange(50)}"], [], words[at : at + 1]]) if len(words) > 1 else words
    return " ".join(words)


@pytest.mark.parametrize("vocabulary", [12, 3000])
def test_removed_lines_equal_all_pairs(documents, vocabulary):
    rng = random.Random(vocabulary)
    bases = [[f"w{int(vocabulary * rng.random() ** 2)}" for _ in range(size)] for size in [1, 2, 3, 4, 5, 8, 10, 20, 40, 90, 200] * 4]
    lines = [edited(rng.choice(bases), rng) for _ in range(400)]
    texts = ["\n".join(lines[i : i + 4]) for i in range(0, 400, 4)] + [None, "", " \n\t", "x " * 50_000, lines[0].upper()]
    rows = {r["doc_id"]: r for r in line_dedup.without_repeated_lines(documents(texts)).collect()}
    expected = repeated(texts)
    assert {(i, x["line_no"]) for i, r in rows.items() for x in r["removed_lines"]} == expected
    for i, text in enumerate(texts):
        kept = None if text is None else "\n".join(line for n, line in enumerate(text.split("\n")) if (i, n) not in expected)
        assert rows[i]["text"] == kept
        for x in rows[i]["removed_lines"]:
            own, match = (word_set(texts[d].split("\n")[n]) for d, n in ((i, x["line_no"]), (x["match_doc_id"], x["match_line_no"])))
            assert (x["match_doc_id"], x["match_line_no"]) < (i, x["line_no"]) and 5 * len(own & match) >= 4 * len(own | match)


def test_one_changed_word_counts_by_its_share(documents):
    ten, five = "a b c d e f g h i j", "q r s t u"
    texts = [f"{ten}\n{five}", f"{ten.replace('e', 'other')}\n{five.replace('s', 'other')}"]
    rows = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(documents(texts)).collect()}
    assert rows == {0: texts[0], 1: "q r other t u"}


def test_repeated_and_null_ids(spark):
    rows = [(1, "a b c", 0), (1, "a b c", 1), (None, "a b c", 2), (2, "a b c\nd", 3)]
    table = spark.createDataFrame(rows, "doc_id long, text string, removed_lines int")
    found = sorted((r["doc_id"] or 0, r["text"], len(r["removed_lines"])) for r in line_dedup.without_repeated_lines(table).collect())
    assert found == [(0, "a b c", 0), (1, "a b c", 0), (1, "a b c", 0), (2, "d", 1)]


def test_long_lines_that_differ_are_not_read_again(documents, monkeypatch):
    rng = random.Random(5)
    texts = [" ".join(f"w{n}" for n in rng.sample(range(1000), 150)) for _ in range(80)]
    tables = {}

    def saved(df, label):
        tables[label] = storage.saved(df, label)
        return tables[label]

    monkeypatch.setattr(line_dedup, "saved", saved)
    assert line_dedup.repeated_lines(documents(texts)).count() == 0
    assert tables["candidates"].count() < 10


def test_copies_with_new_words_are_not_compared_in_all_pairs(documents, monkeypatch):
    rng = random.Random(6)
    base = [f"w{n}" for n in range(60)]
    texts = []
    for copy in range(400):
        words = list(base)
        for at in rng.sample(range(60), 3):
            words[at] = f"new{copy}at{at}"
        texts.append(" ".join(words))
    tables = {}

    def saved(df, label):
        tables[label] = storage.saved(df, label)
        return tables[label]

    monkeypatch.setattr(line_dedup, "saved", saved)
    found = {r["doc_id"] for r in line_dedup.repeated_lines(documents(texts)).collect()}
    assert found == {doc_id for doc_id, _ in repeated(texts)} == set(range(1, 400))
    assert tables["candidates"].count() < 4 * len(texts)
