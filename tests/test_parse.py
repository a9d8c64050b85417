"""Parsing log payloads into flat messages, and the checks built on it.

Payloads here are invented for the tests, malformed ones on purpose.
"""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feed_messages import log_frame, message, ms, wrapped
from rsvpkit.functions.messages import numeric_id
from rsvpkit.operators import parse

T = "2026-06-03T02:00:00"


def _parsed(spark, payloads):
    log = log_frame(spark, [(0, i, T, p) for i, p in enumerate(payloads)])
    return {r["offset"]: r for r in parse.parse_log(log).collect()}


def test_wrapped_and_raw_messages_parse_alike(spark):
    obj = message(ms("2026-06-03T02:00:00"), "100", name='Café "Z" \\ 😀\nline')
    rows = _parsed(spark, [wrapped(obj), json.dumps(obj).encode("utf-8")])
    assert rows[0].asDict() == {**rows[1].asDict(), "offset": 0}
    assert rows[0]["event_name"] == 'Café "Z" \\ 😀\nline'
    assert rows[0]["topic_names"] == ["Outdoors"]


def test_bad_records_give_null_fields(spark):
    rows = _parsed(spark, [None, b"", b"ping", b'"{\\"mtime\\":1', wrapped("[1, 2]"), wrapped("{}")])
    for r in rows.values():
        assert r["mtime"] is None and r["event_id"] is None and r["topic_names"] is None


def test_one_mistyped_field_is_null_while_others_survive(spark):
    # Made-up message: group_id as a quoted string, event_id as a bare number.
    text = '{"mtime": 5, "event": {"event_id": 400000000189, "event_name": "x"}, "group": {"group_id": "77", "group_name": "g"}}'
    r = _parsed(spark, [wrapped(text)])[0]
    assert r["group_id"] is None
    assert r["event_id"] == "400000000189"
    assert (r["mtime"], r["event_name"], r["group_name"]) == (5, "x", "g")


def test_topic_elements_keep_position(spark):
    text = '{"group": {"group_topics": [null, {}, {"topic_name": "a"}, {"topic_name": "a"}]}}'
    assert _parsed(spark, [wrapped(text)])[0]["topic_names"] == [None, None, "a", "a"]


def test_trailing_text_after_an_object_is_not_a_message(spark):
    r = _parsed(spark, [wrapped('{"mtime": 12} trailing')])[0]
    assert r["mtime"] is None


def test_numeric_ids_accept_digits_only(spark):
    df = spark.createDataFrame(
        [(x,) for x in ["007", "abc", "12.7", "1e3", " 12", "12\n", "-5", "9223372036854775807", "9223372036854775808", ""]],
        "raw string",
    )
    got = [r[0] for r in df.select(numeric_id(F.col("raw"))).collect()]
    assert got == [7, None, None, None, None, None, None, 9223372036854775807, None, None]


def test_corrupt_reasons(spark):
    payloads = [
        None,
        b"",
        b"<html>error</html>",
        wrapped('"just a string"'),
        wrapped('{"mtime": "soon"}'),
        wrapped('{"event": "flat"}'),
        wrapped(message(1, "1")),
        wrapped("{}"),
        wrapped('{"group": {"group_name": 5}}'),
    ]
    log = log_frame(spark, [(0, i, T, p) for i, p in enumerate(payloads)])
    got = {r["offset"]: r["reason"] for r in parse.corrupt_records(log).collect()}
    assert got == {0: "null", 1: "empty", 2: "not_json", 3: "not_object", 4: "bad_field", 5: "bad_field"}


def test_message_time_reads_seconds_as_milliseconds(spark):
    payloads = [wrapped(message(ms("2026-06-03T23:59:59.999"), "1")), wrapped(message(1780459200, "2")), wrapped(message(None, "3"))]
    log = log_frame(spark, [(0, i, T, p) for i, p in enumerate(payloads)])
    rows = {r["offset"]: r for r in parse.message_time(parse.parse_log(log)).collect()}
    assert rows[0]["local_time"] == "2026-06-03 23:59:59.999" and rows[0]["hour"] == 23
    assert rows[1]["local_time"].startswith("1970-01-21")
    assert 2 not in rows


def test_message_date_is_the_utc_date(spark):
    log = log_frame(spark, [(0, 0, T, wrapped(message(ms("2026-06-02T23:30:00"), "1")))])
    row = parse.with_message_date(parse.parse_log(log)).first()
    assert str(row["message_date"]) == "2026-06-02"


def test_required_fields_on_a_record_without_message(spark):
    log = log_frame(spark, [(0, 0, T, b"ping"), (0, 1, T, wrapped(message(1, "x1", state="", city="")))])
    rows = {r["offset"]: r for r in parse.required_fields(parse.parse_log(log)).collect()}
    assert not any(rows[0][c] for c in ("has_time", "has_state", "has_city", "has_event_id", "has_group_id"))
    assert rows[1]["has_state"] and rows[1]["has_city"] and not rows[1]["has_event_id"]


def test_partition_counts(spark):
    log = log_frame(spark, [(0, 5, T, wrapped(message(1, "1"))), (0, 9, T, b"ping"), (1, 2, T, None)])
    rows = {r["partition"]: r.asDict() for r in parse.partition_counts(log).collect()}
    assert rows[0] == {"partition": 0, "records": 2, "messages": 1, "min_offset": 5, "max_offset": 9}
    assert rows[1]["messages"] == 0


# Invented messages with arbitrary text and ids; Python's json module is the reference decoder.
_TEXT = st.one_of(st.none(), st.text(max_size=30))


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.one_of(st.none(), st.integers(min_value=-(2**62), max_value=2**62)),
            st.one_of(st.none(), st.text(alphabet="0123456789ab", max_size=22), st.integers(0, 10**15)),
            _TEXT,
            _TEXT,
            st.one_of(st.none(), st.lists(st.one_of(st.none(), st.text(max_size=12)), max_size=4)),
            st.booleans(),
        ),
        min_size=1,
        max_size=15,
    )
)
def test_parse_matches_python_json(spark, rows):
    payloads = []
    for mtime, event_id, name, city, topics, wrap in rows:
        obj = message(mtime, event_id, name=name, city=city, topics=topics)
        text = json.dumps(obj, ensure_ascii=False)
        payloads.append(wrapped(text) if wrap else text.encode("utf-8"))
    parsed = _parsed(spark, payloads)
    for i, (mtime, event_id, name, city, topics, _) in enumerate(rows):
        r = parsed[i]
        assert r["mtime"] == mtime
        assert r["event_id"] == (None if event_id is None else str(event_id))
        assert (r["event_name"], r["group_city"]) == (name, city)
        assert r["topic_names"] == (None if topics is None else list(topics))


def test_mistyped_text_is_null_and_one_bad_topic_costs_no_other(spark):
    odd = {
        "mtime": 5,
        "event": {"event_name": True, "event_id": [1], "time": "soon"},
        "group": {"group_name": {"a": 1}, "group_city": "[Hidden] place", "group_state": "true", "group_country": 7,
                  "group_topics": [{"topic_name": "A"}, 5, None, {"topic_name": False}, {"topic_name": 12}, {}, "{}"]},
    }
    fine = {"mtime": 6, "event": {"event_name": "{x}"}, "group": {"group_topics": "none"}}
    log = log_frame(spark, [(0, i, "2026-06-01 01:00:00", wrapped(m)) for i, m in enumerate([odd, fine])])
    first, second = parse.parse_log(log).orderBy("offset").collect()
    assert (first["mtime"], first["event_name"], first["event_id"], first["event_time"]) == (5, None, None, None)
    assert (first["group_name"], first["group_city"], first["group_state"], first["group_country"]) == (None, "[Hidden] place", "true", "7")
    assert first["topic_names"] == ["A", None, None, None, "12", None, None]
    assert (second["event_name"], second["topic_names"]) == ("{x}", None)
    assert {r["offset"]: r["reason"] for r in parse.corrupt_records(log).collect()} == {0: "bad_field", 1: "bad_field"}
    one = {**fine, "event": {"event_name": True}, "group": {}}
    assert parse.corrupt_records(log_frame(spark, [(0, 0, "2026-06-01 01:00:00", wrapped(one))])).first()["reason"] == "bad_field"


def test_text_after_the_object_or_literal_makes_it_no_message(spark):
    texts = ['{"mtime":12}] junk', '{"mtime":12},{"mtime":13}', '{"mtime":12} x', '[{"mtime":12}]', "5", '{"mtime":12} ']
    log = log_frame(spark, [(0, i, "2026-06-01 01:00:00", t.encode()) for i, t in enumerate(texts)])
    assert [r["mtime"] for r in parse.parse_log(log).orderBy("offset").collect()] == [None, None, None, None, None, 12]
    assert [r["offset"] for r in parse.parse_log(log, only_messages=True).collect()] == [5]
    literal = log_frame(spark, [(0, 0, "2026-06-01 01:00:00", b'"a"] "b"')])
    assert parse.unwrapped(literal).first()["text"] == '"a"] "b"'
