"""Successive versions of each event's name and start time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rsvpkit.functions.messages import numeric_id

POSITION = ["mtime", "partition", "offset"]
# Messages of one event are first compared within spans of so many milliseconds.
SPAN_MS = 60_000


def _changes(rows: DataFrame, *keys) -> DataFrame:
    """Rows whose ``state`` differs from that of the row before them with the same keys."""
    before = F.lag("state").over(Window.partitionBy(*keys).orderBy(*POSITION))
    return rows.withColumn("_before", before).where(~F.col("_before").eqNullSafe(F.col("state"))).drop("_before")


def event_history(messages: DataFrame) -> DataFrame:
    """Every run of consecutive messages that give an event the same name and start time.

    Returns ``event_id``, ``version`` (from 1), ``event_name``, ``time``, ``valid_from`` (the
    run's first ``mtime``) and ``valid_to`` (that of the next run, null for the last).  A
    name that comes back is a new version.  Messages without a numeric event id, a
    group id or a time take no part.

    Messages that repeat the state before them are dropped minute by minute first, so that of a
    busy event only changes and one row a minute meet in one task.
    """
    rows = messages.select(
        numeric_id(F.col("event_id")).alias("event_id"), *POSITION, F.struct("event_name", "event_time").alias("state")
    ).where(F.col("event_id").isNotNull() & messages["group_id"].isNotNull() & F.col("mtime").isNotNull())
    spans = _changes(rows, F.col("event_id"), F.floor(F.col("mtime") / SPAN_MS))
    in_order = Window.partitionBy("event_id").orderBy(*POSITION)
    return _changes(spans, F.col("event_id")).select(
        "event_id",
        F.row_number().over(in_order).alias("version"),
        "state.event_name",
        F.col("state.event_time").alias("time"),
        F.col("mtime").alias("valid_from"),
        F.lead("mtime").over(in_order).alias("valid_to"),
    )
