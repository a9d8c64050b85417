"""Builders of feed messages and log tables for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from rsvpkit.schema import LOG_RECORD


def ms(text: str) -> int:
    """Epoch milliseconds of a UTC time written as ISO text."""
    return int(datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp() * 1000)


def message(
    mtime,
    event_id,
    name="Hike",
    group_id=1,
    group_name="Hikers",
    country="us",
    city="Austin",
    state="TX",
    topics=("Outdoors",),
    event_time=1780000000000,
):
    """A message object shaped like the feed's; ``None`` fields are left out of the JSON."""
    event = {"event_name": name, "event_id": event_id, "time": event_time}
    group = {
        "group_topics": None if topics is None else [None if t is None else {"urlkey": "k", "topic_name": t} for t in topics],
        "group_city": city,
        "group_country": country,
        "group_id": group_id,
        "group_name": group_name,
        "group_state": state,
    }
    return {"mtime": mtime, "event": {k: v for k, v in event.items() if v is not None}, "group": group}


def wrapped(obj) -> bytes:
    """The log payload of a message: its JSON text as a JSON string literal, UTF-8."""
    text = obj if isinstance(obj, str) else json.dumps(obj, ensure_ascii=False)
    return json.dumps(text).encode("utf-8")


def log_frame(spark: SparkSession, records) -> DataFrame:
    """A log DataFrame from ``(partition, offset, arrival_iso, payload_bytes_or_None)`` tuples."""
    rows = [
        (None, payload, "rsvp_events", p, o, datetime.fromisoformat(ts).replace(tzinfo=timezone.utc), 0)
        for p, o, ts, payload in records
    ]
    return spark.createDataFrame(rows, LOG_RECORD)
