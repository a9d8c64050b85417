"""Decode log records into flat messages, and classify the ones that fail.

Each record's payload is unwrapped (see ``functions.envelope``) and parsed once
against the message schema.  Parsing is permissive: a field that is missing,
null or of the wrong JSON type is null while the others survive, and a JSON
number in a text field reads as its literal digits.  Spark's parser reads a
boolean, object or array in a text field as its JSON text, and drops a whole topic
list for one element that is no object.  The few messages whose fields look like that are
parsed once more as a variant, which knows the types.  Text that is not a JSON
object gives a row whose message fields are all null, so one row per record
always comes out and ``(partition, offset)`` stays the record's identity.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rsvpkit.functions.envelope import as_json_array, holds_one_value, literal_content
from rsvpkit.functions.messages import (
    numeric_id,
    topic_names_of,
    topic_names_or_empty,
    utc_date,
    utc_hour,
    utc_text,
    valid_instant,
)
from rsvpkit.schema import ARRAY_OF_MESSAGES, CORRUPT_COLUMN, JSON_OPTIONS, MESSAGE_WITH_CORRUPT, PARSED_COLUMNS, RSVP


# Ends the array in which a message is parsed, so that a text with a closing bracket of its own is noticed.
_CLOSING_TIME = -(2**63) + 1
_CLOSING = f',{{"mtime":{_CLOSING_TIME}}}]'
# Fields of text, by their path in the message.
_TEXT_FIELDS = {
    "event_id": "event.event_id",
    "event_name": "event.event_name",
    "group_name": "group.group_name",
    "group_city": "group.group_city",
    "group_country": "group.group_country",
    "group_state": "group.group_state",
}


def _looks_mistyped(value: Column) -> Column:
    """True for text that may come from a JSON object, array or boolean."""
    return value.startswith("{") | value.startswith("[") | value.isin("true", "false")


def _is_mistyped(path: str) -> Column:
    """True when the text field at ``path`` holds a JSON object, array or boolean; looks closer only if it may."""
    held = F.try_variant_get(F.try_parse_json("text"), f"$.{path}", "variant")
    return F.when(_looks_mistyped(F.col(f"m.{path}")), F.schema_of_variant(held) != "STRING").otherwise(F.lit(False))


def _text_field(path: str) -> Column:
    return F.when(~F.coalesce(_is_mistyped(path), F.lit(False)), F.col(f"m.{path}"))


def _topic_names() -> Column:
    """The message's topic names; a topic that is no object or has no text name gives null."""
    names = topic_names_of(F.col("m.group.group_topics"))
    elements = F.try_variant_get(F.try_parse_json("text"), "$.group.group_topics", "array<variant>")

    def name(topic: Column) -> Column:
        held = F.try_variant_get(topic, "$.topic_name", "variant")
        typed = F.schema_of_variant(held).rlike("^(STRING|BIGINT|DOUBLE|DECIMAL)")
        return F.when(typed, F.try_variant_get(topic, "$.topic_name", "string"))

    lost = names.isNull() & F.col("text").contains('"group_topics"')
    odd = F.coalesce(lost | F.exists(names, _looks_mistyped), F.lit(False))
    return F.when(odd, F.transform(elements, name)).otherwise(names)


def _message_fields() -> list:
    """The flat message columns taken from the parsed struct ``m`` and its ``text``."""
    texts = {name: _text_field(path).alias(name) for name, path in _TEXT_FIELDS.items()}
    return [
        F.col("m.mtime").alias("mtime"),
        texts["event_id"],
        texts["event_name"],
        F.col("m.event.time").alias("event_time"),
        F.col("m.group.group_id").alias("group_id"),
        texts["group_name"],
        texts["group_city"],
        texts["group_country"],
        texts["group_state"],
        _topic_names().alias("topic_names"),
    ]


def _once(frame: DataFrame, carry: Sequence[str], **exprs) -> DataFrame:
    """Add ``exprs`` as columns computed exactly once per row.

    The columns come out of a one-element ``inline`` generator.  Catalyst
    neither pushes filters on generated columns below a generator nor inlines
    them into later projections, so an expensive JSON parse is never repeated
    for each field or predicate that reads it.
    """
    row = F.struct(*[expr.alias(name) for name, expr in exprs.items()])
    return frame.select(*carry, F.inline(F.array(row)))


def unwrapped(log: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """``keep`` columns, ``_null`` (no payload) and ``text``, the payload with its literal wrapping removed.

    Only payloads that start and end with a quote can be literals, so the
    others skip the decoding parse.
    """
    keep = list(keep)
    raw = log.select(*keep, F.col("value").isNull().alias("_null"), F.col("value").cast("string").alias("_raw"))
    maybe = F.col("_raw").startswith('"') & F.col("_raw").endswith('"')
    literal = _once(raw, [*keep, "_null", "_raw"], _literal=F.when(maybe, as_json_array(F.col("_raw"))))
    return _once(literal, [*keep, "_null"], text=literal_content(F.col("_raw"), F.col("_literal")))


def decode_log(
    log: DataFrame, keep: Sequence[str] = ("partition", "offset"), messages: T.ArrayType = ARRAY_OF_MESSAGES
) -> DataFrame:
    """Records with their message text and the parsed message struct ``m``.

    Columns: ``keep``, ``_null`` (no payload), ``text`` (unwrapped),
    ``_object`` (the text is exactly one JSON object) and ``m``.  The text is
    parsed once, as an array of the message and a closing mark: that
    rejects trailing text, arrays, strings and numbers in the same pass that
    reads the fields, while a mistyped field still only nulls itself.
    """
    keep = list(keep)
    parsed = _once(
        unwrapped(log, keep),
        [*keep, "_null", "text"],
        _messages=F.from_json(F.concat(F.lit("["), F.col("text"), F.lit(_CLOSING)), messages, JSON_OPTIONS),
    )
    first, last = F.get("_messages", 0), F.get("_messages", 1)
    whole = (F.size("_messages") == 2) & first.isNotNull() & (last["mtime"] == _CLOSING_TIME)
    is_object = F.coalesce(whole, F.lit(False))
    return parsed.select(
        *keep, "_null", "text", is_object.alias("_object"), F.when(is_object, first).alias("m")
    )


def parse_log(
    log: DataFrame, keep: Sequence[str] = ("partition", "offset"), only_messages: bool = False
) -> DataFrame:
    """One flat row per log record, or per message: ``keep`` columns plus the message fields.

    Columns: ``keep``, mtime, event_id (raw text), event_name, event_time,
    group_id, group_name, group_city, group_country, group_state, topic_names
    (null when the message has no topic array).
    """
    decoded = decode_log(log, keep)
    return (decoded.where("_object") if only_messages else decoded).select(*keep, *_message_fields())


def parse_rsvps(log: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """``parse_log`` with ``rsvp_id``, ``response`` and ``member_id`` under the same rules."""
    own = [F.col("m.rsvp_id"), _text_field("response").alias("response"), F.col("m.member.member_id")]
    return decode_log(log, keep, T.ArrayType(RSVP)).select(*keep, *_message_fields(), *own)


def parsed_message_rows(log: DataFrame) -> DataFrame:
    """``parse_log`` with exactly the flat message columns, keyed by partition and offset."""
    return parse_log(log).select(*PARSED_COLUMNS)


def with_message_date(messages: DataFrame) -> DataFrame:
    """Add ``message_date``, the UTC date of mtime (null when absent or out of range)."""
    return messages.withColumn("message_date", utc_date(F.col("mtime")))


def corrupt_records(log: DataFrame) -> DataFrame:
    """Records that are not a fully valid message, with a reason, for quarantine.

    Reasons: ``null`` (no payload), ``empty``, ``not_json`` (the unwrapped text
    is not valid JSON), ``not_object`` (valid JSON but not an object) and
    ``bad_field`` (an object whose schema field holds a value of the wrong JSON
    type).  Missing or null fields are fine, as is a number in a text field.
    Only records that are not clean messages take the two extra parses that
    tell these apart.
    """
    decoded = decode_log(log)
    checked = _once(
        decoded,
        ["partition", "offset", "_null", "text", "_object"],
        _whole=F.when(~F.col("_object"), as_json_array(F.col("text"))),
        _mistyped=F.when(F.col("_object"), reduce(or_, (_is_mistyped(path) for path in _TEXT_FIELDS.values()))),
        _flagged=F.when(
            F.col("_object"), F.from_json("text", MESSAGE_WITH_CORRUPT, JSON_OPTIONS).getField(CORRUPT_COLUMN)
        ),
    )
    reason = (
        F.when(F.col("_null"), F.lit("null"))
        .when(F.length("text") == 0, F.lit("empty"))
        .when(~F.col("_object") & ~holds_one_value(F.col("_whole")), F.lit("not_json"))
        .when(~F.col("_object"), F.lit("not_object"))
        .when(F.col("_flagged").isNotNull() | F.col("_mistyped"), F.lit("bad_field"))
    )
    return checked.select("partition", "offset", reason.alias("reason"), "text").where(F.col("reason").isNotNull())


def is_message(log: DataFrame) -> DataFrame:
    """Each record's partition and offset with ``is_message``: its text is a JSON object."""
    return decode_log(log).select("partition", "offset", F.col("_object").alias("is_message"))


def partition_counts(log: DataFrame) -> DataFrame:
    """Per log partition: records, records that decode to a message, and the offset range."""
    decoded = decode_log(log)
    return decoded.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_object"), F.lit(1))).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )


def numeric_event_ids(messages: DataFrame) -> DataFrame:
    """Messages with a non-null raw event id, and its 64-bit value when it is digits only."""
    return messages.where(F.col("event_id").isNotNull()).select(
        "partition",
        "offset",
        F.col("event_id").alias("raw_event_id"),
        numeric_id(F.col("event_id")).alias("event_id"),
    )


def topic_names(messages: DataFrame) -> DataFrame:
    """Each message's topic names in order, ``[]`` when it has none."""
    return messages.select("partition", "offset", topic_names_or_empty(F.col("topic_names")).alias("topic_names"))


def message_time(messages: DataFrame) -> DataFrame:
    """UTC date-time text and hour of each message with a representable mtime."""
    return messages.where(valid_instant(F.col("mtime"))).select(
        "partition",
        "offset",
        "mtime",
        utc_text(F.col("mtime")).alias("local_time"),
        utc_hour(F.col("mtime")).alias("hour"),
    )


def required_fields(messages: DataFrame) -> DataFrame:
    """Which of the fields the jobs need each record carries; empty strings count as present."""
    return messages.select(
        "partition",
        "offset",
        F.col("mtime").isNotNull().alias("has_time"),
        F.col("group_state").isNotNull().alias("has_state"),
        F.col("group_city").isNotNull().alias("has_city"),
        numeric_id(F.col("event_id")).isNotNull().alias("has_event_id"),
        F.col("group_id").isNotNull().alias("has_group_id"),
    )
