"""Ids too long for a double stay whole beside null ids.

All pages, texts and turns are made up for the tests.
"""

from __future__ import annotations

from rsvpkit.llm import chat, token_files, warc
from rsvpkit.llm.storage import new_folder

LONG = (1 << 60) + 1


def test_archives_keep_long_ids(spark):
    pages = [(LONG, "u", "same"), (LONG + 2, "v", "same"), (None, "w", "same"), (None, "w", "same"), (5, "x", "other"), (5, "x", "other")]
    folder = new_folder(spark, "test")
    table = spark.createDataFrame([(*page, "y") for page in pages], "page_id long, url string, html string, range_no string")
    warc.write_archives(table.coalesce(1), folder)
    rows = [(r["page_id"], r["record_type"], r["refers_to"]) for r in warc.read_archives(spark, folder).collect()]
    expected = [(LONG, "revisit", LONG + 2), (LONG + 2, "response", None)] + [(None, "response", None)] * 2 + [(5, "response", None)] * 2
    assert sorted(rows, key=str) == sorted(expected, key=str)


def test_token_files_keep_long_and_repeated_ids(spark, word_tokenizer):
    rows = [(LONG, "a"), (LONG + 1, "b"), (None, "c"), (LONG, "a")]
    folder = new_folder(spark, "test")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), folder, word_tokenizer)
    read = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert [r["doc_id"] for r in read] == [None, LONG, LONG, LONG + 1]


def test_conversations_keep_long_ids(spark, byte_tokenizer):
    turns = [(LONG, 0, "user", "a"), (LONG + 1, 0, "user", "b"), (None, 0, "user", "c"), (LONG, 0, "assistant", "d")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").coalesce(1)
    rows = chat.summarize(chat.format_conversations(table, byte_tokenizer), byte_tokenizer).collect()
    assert {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in rows} == {LONG: (2, 1), LONG + 1: (1, 0), None: (1, 0)}
