"""Schemas of the RSVP feed: the log record, the message and the keyed tables.

The message schema is applied on read with ``from_json``; nothing is inferred
and fields outside it (venue, member, response, ...) are ignored.  Every field
is nullable because the feed is dirty.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column name Spark fills with the raw text when a field fails to decode.
CORRUPT_COLUMN = "_corrupt_record"

TOPIC = T.StructType([T.StructField("topic_name", T.StringType())])

EVENT = T.StructType(
    [
        T.StructField("event_name", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("event_id", T.StringType()),
    ]
)

GROUP = T.StructType(
    [
        T.StructField("group_topics", T.ArrayType(TOPIC)),
        T.StructField("group_city", T.StringType()),
        T.StructField("group_country", T.StringType()),
        T.StructField("group_id", T.LongType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("group_state", T.StringType()),
    ]
)

MESSAGE = T.StructType(
    [
        T.StructField("mtime", T.LongType()),
        T.StructField("event", EVENT),
        T.StructField("group", GROUP),
    ]
)

# The message schema plus the column that flags a partly valid message.
MESSAGE_WITH_CORRUPT = T.StructType(
    MESSAGE.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())]
)

# A JSON text holding one message parses as a one-element array of this.
ARRAY_OF_MESSAGES = T.ArrayType(MESSAGE)

# The message with who answered, which RSVP it is and what the answer was.  An RSVP
# that changes is sent again under its rsvp_id.
RSVP = T.StructType(
    MESSAGE.fields
    + [
        T.StructField("rsvp_id", T.LongType()),
        T.StructField("response", T.StringType()),
        T.StructField("member", T.StructType([T.StructField("member_id", T.LongType())])),
    ]
)

# Options for every JSON parse: strict JSON, no single quotes or NaN literals.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
}

# A log record as the Kafka source delivers it; Parquet copies use the same names.
LOG_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

FEED_LINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# Flat parsed message, one row per log record (bad records included).
PARSED_COLUMNS = [
    "partition",
    "offset",
    "mtime",
    "event_id",
    "event_name",
    "event_time",
    "group_id",
    "group_name",
    "group_city",
    "group_country",
    "group_state",
    "topic_names",
]

# Keyed tables: lookup column first.
EVENT_COLUMNS = [
    "event_name",
    "time",
    "group_name",
    "group_country",
    "group_city",
    "group_topics",
]

TABLE_KEYS = {
    "cities": ["group_country", "group_city"],
    "event_by_event_id": ["event_id"],
    "groups_by_city_and_group_id": ["group_city", "group_id"],
    "event_by_group_id": ["group_id", "event_id"],
}

TABLE_COLUMNS = {
    "cities": ["group_country", "group_city"],
    "event_by_event_id": ["event_id"] + EVENT_COLUMNS,
    "groups_by_city_and_group_id": ["group_city", "group_id", "group_name"],
    "event_by_group_id": ["group_id", "event_id"] + EVENT_COLUMNS,
}

# Epoch-millisecond bounds of years 1 to 9999 (UTC), the range a timestamp holds.
MIN_INSTANT_MS = -62135596800000
MAX_INSTANT_MS = 253402300799999

HOUR_MS = 3600000
